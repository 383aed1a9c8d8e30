SELECT card_id, pos_id, transaction_dt,
       card_id || '~' || pos_id || '~' || strftime(transaction_dt, '%Y-%m-%d %H:%M:%S') AS row_key,
       member_id, amount, postcode, status
FROM valid_history_rows
QUALIFY line_no = max(line_no) OVER (PARTITION BY card_id, pos_id, transaction_dt)
