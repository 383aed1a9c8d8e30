$like(valid_history_rows, card_transactions_stg=stage_history_files)
