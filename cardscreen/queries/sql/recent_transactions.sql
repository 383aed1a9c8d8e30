SELECT * FROM rank_genuine_transactions WHERE ranking <= 10
