SELECT reason, count(*) AS payments, count(*) FILTER (f.status IN ('GENUINE', 'FRAUD')) AS checked,
       count(*) FILTER (f.status = 'FRAUD') AS confirmed_fraud,
       confirmed_fraud / nullif(checked, 0) AS fraud_share,
       coalesce(sum(s.amount) FILTER (f.status = 'FRAUD'), 0) AS fraud_amount
FROM scored_payments s LEFT JOIN delivered_ledger f USING (card_id, pos_id, transaction_dt)
WHERE seq IN (SELECT seq FROM stream_ledger_upsert)
GROUP BY reason
