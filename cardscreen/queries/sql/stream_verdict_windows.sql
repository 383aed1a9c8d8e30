SELECT date_trunc('hour', transaction_dt) AS window_start, reason,
       count(*) AS messages, sum(amount) AS amount, max(amount) AS max_amount
FROM scored_payments GROUP BY ALL
