SELECT d.*, CASE WHEN h.row_key IS NULL THEN 'INSERTED' ELSE 'REPLACED' END AS origin
FROM delivered_ledger d LEFT JOIN load_history h USING (card_id, pos_id, transaction_dt)
UNION ALL
SELECT *, 'HISTORY'
FROM load_history ANTI JOIN delivered_ledger USING (card_id, pos_id, transaction_dt)
