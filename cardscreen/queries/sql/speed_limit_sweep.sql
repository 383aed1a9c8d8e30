WITH replays AS (
    SELECT 30 AS max_speed_ms, * FROM ($like(scored_payments, 250=30))
    UNION ALL SELECT 100, * FROM ($like(scored_payments, 250=100))
    UNION ALL SELECT 250, * FROM scored_payments
    UNION ALL SELECT 500, * FROM ($like(scored_payments, 250=500))
    UNION ALL SELECT 1000, * FROM ($like(scored_payments, 250=1000))
)
SELECT max_speed_ms, count(*) FILTER (r.reason = 'SPEED') AS speed_declines,
       count(DISTINCT r.card_id) FILTER (r.reason = 'SPEED') AS cards,
       coalesce(sum(r.amount) FILTER (r.reason = 'SPEED'), 0) AS declined_amount,
       count(*) FILTER (r.status = 'FRAUD' AND s.status = 'GENUINE') AS newly_declined,
       count(*) FILTER (r.status = 'GENUINE' AND s.status = 'FRAUD') AS newly_approved
FROM (SELECT unnest([30, 100, 250, 500, 1000]) AS max_speed_ms)
LEFT JOIN replays r USING (max_speed_ms)
LEFT JOIN scored_payments s USING (seq)
GROUP BY ALL
