SELECT seq, card_id, coalesce(score, 0) AS score, coalesce(ucl, 0) AS ucl
FROM decode_messages LEFT JOIN build_profiles USING (card_id)
