WITH RECURSIVE steps AS MATERIALIZED (
    SELECT m.*, z.lat, z.lon, coalesce(p.score, 0) AS score, coalesce(p.ucl, 0) AS ucl,
           coalesce(p.score, 0) < 200 AS low_score,
           m.amount - coalesce(p.ucl, 0) > 1e-9 AS over_ucl,
           row_number() OVER (PARTITION BY m.card_id ORDER BY m.seq) AS step
    FROM decode_messages m
    LEFT JOIN build_profiles p ON p.card_id = m.card_id
    LEFT JOIN load_postcodes z ON z.postcode = m.postcode
), walk AS (
    SELECT p.card_id, 1::BIGINT AS step,
           {'postcode': p.postcode, 'transaction_dt': p.transaction_dt, 'lat': z.lat, 'lon': z.lon}
               AS place
    FROM build_profiles p LEFT JOIN load_postcodes z ON z.postcode = p.postcode
    UNION ALL
    SELECT s.card_id, s.step + 1,
           CASE WHEN low_score OR over_ucl OR $speed(w.place, s) > 250 / 1000 THEN w.place
                ELSE {'postcode': s.postcode, 'transaction_dt': s.transaction_dt,
                      'lat': s.lat, 'lon': s.lon} END
    FROM walk w JOIN steps s ON s.card_id = w.card_id AND s.step = w.step
)
SELECT s.* EXCLUDE (lat, lon, step), w.place.postcode AS last_postcode,
       w.place.transaction_dt AS last_dt, $speed(w.place, s) > 250 / 1000 AS too_fast,
       CASE WHEN NOT low_score AND NOT over_ucl THEN $speed(w.place, s) END AS speed,
       CASE WHEN low_score THEN 'LOW_SCORE' WHEN over_ucl THEN 'OVER_UCL'
            WHEN too_fast THEN 'SPEED' ELSE 'OK' END AS reason,
       CASE WHEN reason = 'OK' THEN 'GENUINE' ELSE 'FRAUD' END AS status
FROM steps s LEFT JOIN walk w ON w.card_id = s.card_id AND w.step = s.step
