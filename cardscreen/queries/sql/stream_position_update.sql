SELECT p.* REPLACE (
           CASE WHEN g.seq IS NULL THEN p.postcode ELSE g.postcode END AS postcode,
           coalesce(g.transaction_dt, p.transaction_dt) AS transaction_dt),
       g.seq AS last_seq
FROM build_profiles p
LEFT JOIN (
    SELECT * FROM scored_payments WHERE status = 'GENUINE'
    QUALIFY seq = max(seq) OVER (PARTITION BY card_id)
) g ON g.card_id = p.card_id
