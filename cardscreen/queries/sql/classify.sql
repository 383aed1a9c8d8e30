SELECT seq, low_score, over_ucl, too_fast, reason, status FROM scored_payments
