SELECT card_id, pos_id, transaction_dt, member_id, amount, postcode, status, seq
FROM scored_payments
