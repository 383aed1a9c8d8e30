WITH RECURSIVE links AS (SELECT DISTINCT card_id, pos_id FROM load_history),
cards AS (
    SELECT card_id, count(DISTINCT pos_id) AS terminals,
           count(*) FILTER (status = 'FRAUD') > 0 AS defrauded
    FROM load_history GROUP BY ALL
), steps AS (
    SELECT 0 AS step, *, defrauded::INT::DOUBLE AS risk FROM cards
    UNION ALL
    SELECT step + 1, card_id, terminals, defrauded, 0.15 * defrauded::INT + 0.85 * sum(passed_on)
    FROM (
        SELECT step, pos_id, sum(risk / terminals) / count(*) AS passed_on
        FROM steps JOIN links USING (card_id) WHERE step < 10 GROUP BY step, pos_id
    ) JOIN links USING (pos_id) JOIN cards USING (card_id)
    GROUP BY step, card_id, terminals, defrauded
)
SELECT * EXCLUDE (step) FROM steps WHERE step = 10
