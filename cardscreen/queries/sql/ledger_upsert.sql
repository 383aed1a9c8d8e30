SELECT * EXCLUDE (origin) FROM load_history_files
