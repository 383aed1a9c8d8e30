SELECT * FROM stage_history_files
