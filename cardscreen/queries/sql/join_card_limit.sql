SELECT card_id, pos_id, transaction_dt, amount, ucl
FROM latest_transaction JOIN card_limits USING (card_id)
