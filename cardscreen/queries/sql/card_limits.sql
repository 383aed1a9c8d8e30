SELECT card_id, count(*) AS recent_rows, avg(amount) AS mean_amount,
       stddev_pop(amount) AS stddev_amount, mean_amount + 3 * stddev_amount AS ucl
FROM ($like(rank_genuine_transactions)) WHERE ranking <= 10 GROUP BY card_id
