WITH genuine AS (
    SELECT *, min(ranking) OVER (PARTITION BY card_id, transaction_dt) AS top_of_second
    FROM rank_genuine_transactions
), wanted AS (
    SELECT l.card_id, l.pos_id, l.transaction_dt, s.top_of_second, unnest(range(10)) AS behind
    FROM load_history l
    ASOF LEFT JOIN (SELECT DISTINCT card_id, transaction_dt, top_of_second FROM genuine) s
        ON s.card_id = l.card_id AND s.transaction_dt < l.transaction_dt
)
SELECT w.card_id, w.pos_id, w.transaction_dt, count(g.ranking) AS recent_rows,
       avg(g.amount) + 3 * stddev_pop(g.amount) AS ucl,
       first(g.postcode ORDER BY g.ranking, g.pos_id) AS last_postcode,
       max(g.transaction_dt) AS last_dt
FROM wanted w
LEFT JOIN genuine g ON g.card_id = w.card_id AND g.ranking = w.top_of_second + w.behind
GROUP BY ALL
