SELECT date_trunc('month', transaction_dt)::DATE AS month,
       count(*) - count(seq) AS loaded_rows, count(seq) AS streamed_rows
FROM stream_ledger_upsert GROUP BY ALL
