WITH pasts AS (
    SELECT p.*, {'lat': z.lat, 'lon': z.lon, 'transaction_dt': p.last_dt} AS place
    FROM point_in_time_profiles p LEFT JOIN load_postcodes z ON z.postcode = p.last_postcode
)
SELECT l.transaction_dt, l.amount, l.status, coalesce(s.score, 0) < 200 AS low_score,
       l.amount - coalesce(p.ucl, 0) > 1e-9 AS over_ucl, $speed(p.place, l) > 0.25 AS too_fast,
       CASE WHEN p.recent_rows = 0 THEN 'NO_HISTORY' WHEN low_score THEN 'LOW_SCORE'
            WHEN over_ucl THEN 'OVER_UCL' WHEN too_fast THEN 'SPEED' ELSE 'OK' END AS reason
FROM located_ledger l
JOIN pasts p USING (card_id, pos_id, transaction_dt)
LEFT JOIN lowest_scores s USING (member_id)
WHERE l.status IN ('GENUINE', 'FRAUD') AND l.amount IS NOT NULL
