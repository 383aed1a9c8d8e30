SELECT *, date_trunc('month', transaction_dt)::DATE AS month FROM stream_ledger_upsert
