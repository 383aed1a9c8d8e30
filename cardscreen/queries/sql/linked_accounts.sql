WITH RECURSIVE links AS (
    SELECT DISTINCT card_id, nullif(member_id, '') AS member_id, status = 'FRAUD' AS fraud
    FROM (FROM load_history UNION ALL BY NAME FROM card_member) WHERE card_id <> ''
), reach AS (
    SELECT card_id AS origin, card_id FROM links
    UNION
    SELECT origin, b.card_id
    FROM (SELECT DISTINCT origin, member_id FROM reach JOIN links USING (card_id))
    JOIN links b USING (member_id) WHERE origin < b.card_id
), cards AS (SELECT card_id, min(origin) AS group_id FROM reach GROUP BY ALL)
SELECT * FROM cards JOIN (
    SELECT group_id, count(DISTINCT card_id) AS group_cards,
           count(DISTINCT member_id) AS group_members,
           count(DISTINCT card_id) FILTER (fraud) AS defrauded_cards
    FROM links JOIN cards USING (card_id) GROUP BY ALL
) USING (group_id)
