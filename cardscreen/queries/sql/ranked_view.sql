SELECT card_id, count(*) AS genuine_rows, max(ranking) AS deepest_rank
FROM rank_genuine_transactions GROUP BY card_id
