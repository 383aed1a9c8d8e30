SELECT card_id, stddev_amount FROM card_limits
