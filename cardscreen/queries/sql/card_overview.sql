SELECT l.card_id, count(*) AS ledger_rows, count(*) FILTER (l.status = 'FRAUD') AS fraud_rows,
       count(r.ranking) AS ranked_rows, max(r.transaction_dt) AS latest_dt,
       avg(r.amount) FILTER (r.ranking <= 10) AS recent_mean,
       any_value(p.postcode) AS last_postcode, any_value(p.transaction_dt) AS last_dt
FROM load_history l
LEFT JOIN ($like(rank_genuine_transactions)) r
       ON r.card_id = l.card_id AND r.pos_id = l.pos_id AND r.transaction_dt = l.transaction_dt
LEFT JOIN build_profiles p ON p.card_id = l.card_id
GROUP BY l.card_id
