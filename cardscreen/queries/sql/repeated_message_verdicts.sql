SELECT card_id, pos_id, transaction_dt, count(*) AS messages, count(DISTINCT amount) AS amounts,
       arg_min(status, seq) AS first_status, arg_max(status, seq) AS last_status,
       count(*) FILTER (status <> previous) AS flips
FROM (
    SELECT *,
           lag(status) OVER (PARTITION BY card_id, pos_id, transaction_dt ORDER BY seq) AS previous
    FROM scored_payments
)
GROUP BY ALL HAVING messages > 1
