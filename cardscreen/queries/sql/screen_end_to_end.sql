SELECT t.*, p.card_id IS NOT NULL AS has_profile, p.ucl, p.score, p.postcode, p.transaction_dt
FROM (
    SELECT card_id, count(*) AS ledger_rows,
           count(*) FILTER (status = 'GENUINE') AS genuine_rows,
           count(*) FILTER (status = 'FRAUD') AS fraud_rows,
           coalesce(sum(amount) FILTER (status = 'GENUINE'), 0) AS genuine_amount
    FROM stream_ledger_upsert GROUP BY card_id
) t LEFT JOIN stream_position_update p ON p.card_id = t.card_id
