SELECT d.*, CASE WHEN h.row_key IS NULL THEN 'INSERTED' ELSE 'REPLACED' END AS origin,
       h.status AS previous_status
FROM delivered_ledger d LEFT JOIN stream_ledger_upsert h USING (card_id, pos_id, transaction_dt)
UNION ALL
SELECT * EXCLUDE (seq), CASE WHEN seq IS NULL THEN 'HISTORY' ELSE 'STREAM' END, NULL
FROM stream_ledger_upsert ANTI JOIN delivered_ledger USING (card_id, pos_id, transaction_dt)
