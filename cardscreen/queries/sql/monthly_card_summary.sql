SELECT *, sum(genuine_amount) OVER (PARTITION BY card_id ORDER BY month) AS genuine_to_date
FROM (
    SELECT card_id, date_trunc('month', transaction_dt)::DATE AS month,
           count(*) FILTER (status = 'GENUINE') AS genuine_rows,
           count(*) FILTER (status = 'FRAUD') AS fraud_rows,
           count(*) - genuine_rows - fraud_rows AS other_rows,
           coalesce(sum(amount) FILTER (status = 'GENUINE'), 0) AS genuine_amount,
           coalesce(sum(amount) FILTER (status = 'FRAUD'), 0) AS fraud_amount,
           count(DISTINCT pos_id) AS terminals
    FROM load_history_files GROUP BY 1, 2
)
