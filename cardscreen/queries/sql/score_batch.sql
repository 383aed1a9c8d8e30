SELECT seq, card_id, score, ucl, last_postcode, last_dt, speed, reason, status FROM scored_payments
