WITH settings AS (
    SELECT recent_n, unnest([1, 2, 3, 4]) AS sigmas
    FROM (SELECT unnest([5, 10, 20, 50]) AS recent_n)
), limits AS (
    SELECT recent_n, sigmas, card_id, avg(amount) + sigmas * stddev_pop(amount) AS ucl
    FROM settings JOIN (
        SELECT *, rank() OVER (PARTITION BY card_id ORDER BY transaction_dt DESC, amount DESC) AS r
        FROM load_history WHERE status = 'GENUINE' AND transaction_dt < '2023-12-01'
    ) ON r <= recent_n
    GROUP BY recent_n, sigmas, card_id
), tested AS (
    SELECT recent_n, sigmas, status, amount - ucl > 1e-9 AS flagged
    FROM load_history JOIN limits USING (card_id) WHERE transaction_dt >= '2023-12-01'
)
SELECT recent_n, sigmas,
       count(*) FILTER (flagged AND status = 'FRAUD') AS caught,
       count(*) FILTER (NOT flagged AND status = 'FRAUD') AS missed,
       count(*) FILTER (flagged AND status = 'GENUINE') AS false_alarms,
       count(*) FILTER (NOT flagged AND status = 'GENUINE') AS passed,
       caught / nullif(caught + false_alarms, 0) AS hit_rate
FROM settings LEFT JOIN tested USING (recent_n, sigmas) GROUP BY recent_n, sigmas
