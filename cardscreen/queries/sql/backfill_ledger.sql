SELECT * FROM stream_ledger_upsert
