SELECT seq, card_id, p.postcode AS last_postcode, p.transaction_dt AS last_dt
FROM decode_messages LEFT JOIN build_profiles p USING (card_id)
