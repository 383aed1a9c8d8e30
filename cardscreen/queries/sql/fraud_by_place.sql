SELECT month, ['CITY', 'STATE', NULL, 'TOTAL'][grouping(l.state_name, l.city) + 1] AS level,
       coalesce(l.state_name, 'ALL') AS state_name, coalesce(l.city, 'ALL') AS city,
       count(*) AS payments, count(*) FILTER (status = 'FRAUD') AS fraud_rows,
       fraud_rows / payments AS fraud_rate,
       count(DISTINCT card_id) FILTER (status = 'FRAUD') AS fraud_cards,
       coalesce(sum(amount) FILTER (status = 'FRAUD'), 0) AS fraud_amount
FROM (SELECT *, date_trunc('month', transaction_dt)::DATE AS month FROM located_ledger) l
WHERE status IN ('GENUINE', 'FRAUD')
GROUP BY month, ROLLUP (l.state_name, l.city)
