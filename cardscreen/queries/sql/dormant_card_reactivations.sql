WITH uses AS (
    SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY transaction_dt, pos_id) AS use_no,
           row_number() OVER (PARTITION BY card_id, pos_id ORDER BY transaction_dt) AS visit_no
    FROM located_ledger
)
SELECT b.card_id, b.pos_id, b.transaction_dt, b.amount, b.status, a.transaction_dt AS previous_dt,
       (date_diff('second', a.transaction_dt, b.transaction_dt) // 86400)::INT AS silent_days,
       $km(a, b) AS km, b.visit_no = 1 AS new_terminal
FROM uses a JOIN uses b ON b.card_id = a.card_id AND b.use_no = a.use_no + 1
WHERE silent_days >= 60
