SELECT * EXCLUDE (ranking) FROM rank_genuine_transactions WHERE ranking = 1
