SELECT * FROM valid_history_rows
QUALIFY line_no = max(line_no) OVER (PARTITION BY card_id, pos_id, transaction_dt)
