SELECT seq, card_id, transaction_dt, status,
       date_diff('second', transaction_dt,
                 max(transaction_dt) OVER (PARTITION BY card_id ORDER BY seq)) AS seconds_late,
       coalesce(status = 'GENUINE' AND transaction_dt < last_dt, false) AS rewinds
FROM scored_payments QUALIFY seconds_late > 0
