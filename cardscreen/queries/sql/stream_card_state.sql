SELECT seq, card_id, last_postcode, last_dt, speed, reason, status FROM scored_payments
