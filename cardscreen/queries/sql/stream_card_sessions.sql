WITH gaps AS (
    SELECT *, date_diff('second', lag(transaction_dt) OVER card, transaction_dt) AS gap
    FROM decode_messages WINDOW card AS (PARTITION BY card_id ORDER BY transaction_dt, seq)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER card AS session_no
    FROM gaps WINDOW card AS (PARTITION BY card_id ORDER BY transaction_dt, seq)
)
SELECT card_id, min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt,
       count(*) AS messages, sum(amount) AS amount, count(DISTINCT postcode) AS postcodes
FROM numbered GROUP BY card_id, session_no
