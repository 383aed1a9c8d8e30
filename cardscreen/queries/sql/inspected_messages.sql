SELECT *, CASE WHEN j.seq IS NULL THEN 'BAD_JSON'
               WHEN amount IS NULL THEN 'BAD_AMOUNT'
               WHEN transaction_dt IS NULL THEN 'BAD_TIME'
               WHEN coalesce(card_id, '') = '' THEN 'NO_CARD'
               WHEN coalesce(pos_id, '') = '' THEN 'NO_POS' END AS reject_reason
FROM stream_source LEFT JOIN decode_json j USING (seq)
