WITH RECURSIVE links AS (
    SELECT card_id, pos_id, amount FROM load_history
    QUALIFY status = 'FRAUD' AND 10 * count(*) FILTER (status = 'FRAUD') OVER (PARTITION BY pos_id)
                                 >= count(*) OVER (PARTITION BY pos_id)
), reach AS (
    SELECT card_id AS origin, card_id FROM links
    UNION
    SELECT origin, b.card_id
    FROM (SELECT DISTINCT origin, pos_id FROM reach JOIN links USING (card_id))
    JOIN links b USING (pos_id) WHERE origin < b.card_id
), cards AS (SELECT card_id, min(origin) AS ring_id FROM reach GROUP BY ALL)
SELECT * FROM cards JOIN (
    SELECT ring_id, count(DISTINCT card_id) AS ring_cards, count(DISTINCT pos_id) AS ring_terminals,
           coalesce(sum(amount), 0) AS ring_amount
    FROM links JOIN cards USING (card_id) GROUP BY ALL
) USING (ring_id)
