SELECT card_id, pos_id, transaction_dt, amount,
       lag(transaction_dt) OVER (PARTITION BY card_id, pos_id, amount ORDER BY transaction_dt)
           AS previous_dt,
       date_diff('second', previous_dt, transaction_dt) AS seconds
FROM load_history WHERE status = 'GENUINE' AND amount > 0 QUALIFY seconds <= 120
