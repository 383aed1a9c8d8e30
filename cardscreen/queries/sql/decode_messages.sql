SELECT seq, card_id, member_id, amount, postcode, pos_id, transaction_dt
FROM inspected_messages WHERE reject_reason IS NULL
