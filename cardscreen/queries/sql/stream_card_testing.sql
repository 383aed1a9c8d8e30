SELECT m.seq, m.card_id, m.transaction_dt, m.amount,
       count(*) AS probes, min(p.transaction_dt) AS first_probe_dt
FROM decode_messages m JOIN decode_messages p ON p.card_id = m.card_id
WHERE m.amount >= 50 AND p.amount > 0 AND p.amount <= 2
  AND date_diff('second', p.transaction_dt, m.transaction_dt) BETWEEN 1 AND 1800
GROUP BY ALL HAVING probes >= 2
