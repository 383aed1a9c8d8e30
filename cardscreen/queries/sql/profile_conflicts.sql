SELECT r.card_id, count(*) AS combinations, count(DISTINCT r.pos_id) AS latest_rows,
       min(score) AS min_score, max(score) AS max_score,
       min(coalesce(score, 0)) < 200 AND max(coalesce(score, 0)) >= 200 AS verdict_at_stake,
       bool_or(m.card_id IS NOT DISTINCT FROM r.card_id) AS own_card_listed
FROM rank_genuine_transactions r
JOIN member_score USING (member_id)
JOIN card_member m USING (member_id)
WHERE ranking = 1 GROUP BY r.card_id HAVING combinations > 1
