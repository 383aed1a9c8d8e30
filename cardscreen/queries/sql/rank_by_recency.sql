SELECT card_id, pos_id, transaction_dt, amount, ranking FROM rank_genuine_transactions
