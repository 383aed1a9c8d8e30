SELECT card_id, mean_amount FROM card_limits
