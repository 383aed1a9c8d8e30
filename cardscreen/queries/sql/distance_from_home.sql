WITH homes AS (
    SELECT card_id, postcode, lat, lon FROM located_ledger
    WHERE status = 'GENUINE' AND lat IS NOT NULL GROUP BY card_id, postcode, lat, lon
    QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY count(*) DESC, postcode) = 1
)
SELECT card_id, home_postcode, count(*) FILTER (status = 'GENUINE') AS genuine_rows,
       count(*) FILTER (status = 'FRAUD') AS fraud_rows,
       median(km) FILTER (status = 'GENUINE') AS median_km,
       max(km) FILTER (status = 'GENUINE') AS max_km,
       median(km) FILTER (status = 'FRAUD') AS fraud_median_km
FROM (
    SELECT card_id, h.postcode AS home_postcode, status, $km(h, l) AS km
    FROM located_ledger l JOIN homes h USING (card_id) WHERE l.lat IS NOT NULL
)
GROUP BY ALL
