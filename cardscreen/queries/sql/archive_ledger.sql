SELECT l.* EXCLUDE (row_key),
       CASE WHEN transaction_dt >= '2023-11-01' OR ranking <= 10 THEN 'LIVE' ELSE 'ARCHIVE' END
           AS tier,
       date_trunc('month', transaction_dt)::DATE AS month
FROM load_history l LEFT JOIN rank_genuine_transactions USING (card_id, pos_id, transaction_dt)
