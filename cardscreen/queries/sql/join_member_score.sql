SELECT card_id, pos_id, transaction_dt, member_id, score
FROM latest_transaction JOIN lowest_scores USING (member_id)
