WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY pos_id) AS cards
    FROM (SELECT DISTINCT pos_id, card_id FROM load_history) QUALIFY cards >= 5
)
SELECT a.pos_id AS pos_a, b.pos_id AS pos_b, count(*) AS shared_cards,
       count(*) / (a.cards + b.cards - count(*)) AS similarity
FROM links a JOIN links b ON a.card_id = b.card_id AND a.pos_id < b.pos_id
GROUP BY a.pos_id, b.pos_id, a.cards, b.cards HAVING similarity >= 0.5
