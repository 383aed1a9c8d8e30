SELECT r.card_id, m.card_purchase_dt, r.transaction_dt, r.member_id, m.member_joining_dt,
       m.country, m.city, l.ucl, r.postcode, s.score
FROM ($like(rank_genuine_transactions)) r
JOIN ($like(card_limits)) l ON l.card_id = r.card_id
JOIN member_score s ON s.member_id = r.member_id
JOIN card_member m ON m.member_id = r.member_id
WHERE r.ranking = 1
QUALIFY 1 = row_number() OVER (
    PARTITION BY r.card_id
    ORDER BY r.pos_id, s.score, coalesce(m.card_id = r.card_id, false) DESC, m.card_id,
             m.card_purchase_dt, m.member_joining_dt, m.country, m.city)
