SELECT seq, last_postcode, last_dt, postcode, transaction_dt, speed
FROM scored_payments WHERE speed IS NOT NULL
