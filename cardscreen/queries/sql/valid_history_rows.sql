SELECT * FROM (
    SELECT line_no, card_id, pos_id, $time(s.transaction_dt) AS transaction_dt, member_id,
           CASE WHEN isfinite(s.amount) THEN s.amount END AS amount, postcode, status
    FROM card_transactions_stg s
)
WHERE card_id <> '' AND pos_id <> '' AND transaction_dt IS NOT NULL
