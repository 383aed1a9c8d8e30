SELECT seq, card_id, too_fast FROM scored_payments
