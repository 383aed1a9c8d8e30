SELECT card_id, pos_id, transaction_dt, s.amount AS stream_amount, s.status AS stream_status,
       f.amount AS file_amount, f.status AS file_status,
       CASE WHEN f.row_key IS NULL THEN 'STREAM_ONLY'
            WHEN s.row_key IS NULL THEN 'FILE_ONLY'
            WHEN coalesce(f.status, '') NOT IN ('GENUINE', 'FRAUD') THEN 'UNREVIEWED'
            WHEN f.status = 'FRAUD' AND s.status = 'GENUINE' THEN 'MISSED_FRAUD'
            WHEN f.status = 'GENUINE' AND s.status = 'FRAUD' THEN 'FALSE_ALARM'
            WHEN f.amount IS NULL OR abs(f.amount - s.amount) > 0.005 THEN 'AMOUNT_DIFFERS'
            ELSE 'MATCH' END AS outcome
FROM (SELECT * FROM stream_ledger_upsert WHERE seq IS NOT NULL) s
FULL JOIN delivered_ledger f USING (card_id, pos_id, transaction_dt)
WHERE transaction_dt >= '2024-01-01'
