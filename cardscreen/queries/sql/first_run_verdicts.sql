SELECT * FROM scored_payments
WHERE coalesce(
    seq < (SELECT min(seq) FROM inspected_messages WHERE arrived_at >= '2024-02-01'), true)
