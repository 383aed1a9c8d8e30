SELECT seq, amount, ucl, over_ucl FROM scored_payments
