SELECT date_trunc('month', transaction_dt)::DATE AS month, reason,
       count(*) FILTER (status = 'FRAUD') AS fraud_rows,
       count(*) FILTER (status = 'GENUINE') AS genuine_rows,
       coalesce(sum(amount) FILTER (status = 'FRAUD'), 0) AS fraud_amount,
       coalesce(sum(amount) FILTER (status = 'GENUINE'), 0) AS genuine_amount
FROM judged_history GROUP BY ALL
