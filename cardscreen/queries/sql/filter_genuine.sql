SELECT * EXCLUDE (row_key) FROM load_history WHERE status = 'GENUINE'
