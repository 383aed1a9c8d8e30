WITH RECURSIVE amounts AS (
    SELECT card_id, amount FROM load_history WHERE status = 'GENUINE' AND amount IS NOT NULL
), passes AS (
    SELECT card_id, avg(amount) + 3 * stddev_pop(amount) AS ucl, count(*) AS kept,
           0::BIGINT AS removed, 0 AS rounds
    FROM amounts GROUP BY card_id
    UNION ALL
    SELECT card_id, avg(amount) + 3 * stddev_pop(amount), count(*), removed + kept - count(*),
           rounds + 1
    FROM passes JOIN amounts USING (card_id) WHERE amount - ucl <= 1e-9
    GROUP BY card_id, kept, removed, rounds HAVING count(*) < kept
)
SELECT * FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY card_id)
