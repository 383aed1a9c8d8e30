WITH terminals AS (
    SELECT pos_id, count(*) AS n, count(*) FILTER (status = 'FRAUD') AS fraud_rows,
           count(DISTINCT card_id) FILTER (status = 'FRAUD') AS fraud_cards, 1.96::DOUBLE AS z
    FROM load_history WHERE status IN ('GENUINE', 'FRAUD') GROUP BY pos_id HAVING fraud_rows > 0
), risks AS (
    SELECT *, fraud_rows / n AS p,
           (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
               AS risk
    FROM terminals
)
SELECT pos_id, row_number() OVER (ORDER BY risk DESC, pos_id)::INT AS ranking, n AS payments,
       fraud_rows, fraud_cards, risk
FROM risks QUALIFY ranking <= 100
