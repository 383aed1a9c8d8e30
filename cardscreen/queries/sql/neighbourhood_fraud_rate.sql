SELECT *, fraud_rows / payments AS fraud_rate,
       fraud_rate / (SELECT nullif(sum(fraud_rows), 0) / sum(payments) FROM active_postcodes)
           AS lift
FROM (
    SELECT centre AS postcode, count(*) AS postcodes, sum(payments)::BIGINT AS payments,
           sum(fraud_rows)::BIGINT AS fraud_rows
    FROM nearby_postcodes GROUP BY centre
)
