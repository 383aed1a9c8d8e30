WITH ordered AS (
    SELECT *, count(*) FILTER (status = 'GENUINE') OVER card AS genuine_so_far,
           lag(transaction_dt) OVER card AS previous_dt, lead(transaction_dt) OVER card AS next_dt
    FROM load_history WHERE status IN ('GENUINE', 'FRAUD')
    WINDOW card AS (PARTITION BY card_id ORDER BY transaction_dt, pos_id)
)
SELECT card_id, row_number() OVER (PARTITION BY card_id ORDER BY genuine_so_far)::INT AS episode_no,
       min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt, count(*) AS payments,
       count(DISTINCT pos_id) AS terminals, coalesce(sum(amount), 0) AS amount,
       first(previous_dt ORDER BY transaction_dt, pos_id) AS genuine_before,
       last(next_dt ORDER BY transaction_dt, pos_id) AS genuine_after
FROM ordered WHERE status = 'FRAUD' GROUP BY card_id, genuine_so_far
