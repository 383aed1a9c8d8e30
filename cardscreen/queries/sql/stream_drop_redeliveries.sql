SELECT card_id, pos_id, transaction_dt, seq, member_id, amount, postcode FROM decode_messages
QUALIFY seq = min(seq) OVER (PARTITION BY card_id, pos_id, transaction_dt)
