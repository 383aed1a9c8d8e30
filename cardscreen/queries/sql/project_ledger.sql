SELECT card_id, pos_id, transaction_dt, card_id || '~' || pos_id || '~' || canonical_dt AS row_key,
       member_id, amount, postcode, status, line_no
FROM valid_history_rows JOIN format_timestamps USING (line_no)
