WITH grown AS MATERIALIZED ($like(stream_ledger_upsert, scored_payments=first_run_verdicts)),
     moved AS ($like(stream_position_update, scored_payments=first_run_verdicts)),
     rebuilt AS ($like(rebuilt_profiles, load_history_files=grown))
$like(refresh_profiles, build_profiles=moved, rebuilt_profiles=rebuilt)
