WITH keyed AS (
    SELECT *, max(line_no) OVER (PARTITION BY card_id, pos_id, transaction_dt) AS winner_line_no
    FROM valid_history_rows
)
SELECT s.line_no, s.card_id, s.pos_id, s.transaction_dt,
       CASE WHEN coalesce(s.card_id, '') = '' THEN 'NO_CARD'
            WHEN coalesce(s.pos_id, '') = '' THEN 'NO_POS'
            WHEN k.line_no IS NULL THEN 'BAD_TIME'
            WHEN (k.member_id, k.amount, k.postcode, k.status)
                 IS NOT DISTINCT FROM (w.member_id, w.amount, w.postcode, w.status) THEN 'REPEAT'
            ELSE 'OVERWRITTEN' END AS reason,
       k.winner_line_no
FROM card_transactions_stg s
LEFT JOIN keyed k ON k.line_no = s.line_no
LEFT JOIN keyed w ON w.line_no = k.winner_line_no
WHERE k.line_no IS NULL OR k.line_no <> k.winner_line_no
