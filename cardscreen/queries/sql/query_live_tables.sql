WITH grown AS MATERIALIZED ($like(stream_ledger_upsert, scored_payments=first_run_verdicts)),
     moved AS ($like(stream_position_update, scored_payments=first_run_verdicts))
SELECT 1 AS stage, * FROM card_overview
UNION ALL
SELECT 2, * FROM ($like(card_overview, load_history=grown, build_profiles=moved))
UNION ALL
SELECT 3, * FROM ($like(card_overview, load_history=stream_ledger_upsert,
                        build_profiles=stream_position_update))
