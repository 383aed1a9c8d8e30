SELECT postcode, lat, lon, count(*) AS payments, count(*) FILTER (status = 'FRAUD') AS fraud_rows
FROM located_ledger WHERE status IN ('GENUINE', 'FRAUD') AND lat IS NOT NULL GROUP BY ALL
