$like(load_history, valid_history_rows=valid_delivered_rows)
