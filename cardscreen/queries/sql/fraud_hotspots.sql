WITH RECURSIVE hot AS (
    SELECT postcode FROM neighbourhood_fraud_rate WHERE fraud_rows >= 3 AND lift >= 1.5
), reach AS (
    SELECT postcode AS origin, postcode FROM hot
    UNION
    SELECT r.origin, n.postcode
    FROM reach r JOIN nearby_postcodes n ON n.centre = r.postcode
    WHERE n.postcode IN (FROM hot)
)
SELECT origin AS postcode, min(r.postcode) AS hotspot_id, count(*) AS postcodes,
       sum(payments)::BIGINT AS payments, sum(fraud_rows)::BIGINT AS fraud_rows
FROM reach r JOIN active_postcodes USING (postcode) GROUP BY origin
