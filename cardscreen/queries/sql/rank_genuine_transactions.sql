SELECT card_id, pos_id, transaction_dt, member_id, amount, postcode,
       rank() OVER (PARTITION BY card_id ORDER BY transaction_dt DESC, amount DESC NULLS LAST)::INT
           AS ranking
FROM load_history WHERE status = 'GENUINE'
