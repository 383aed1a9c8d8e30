SELECT seq, score, low_score FROM scored_payments
