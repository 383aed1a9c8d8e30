SELECT * REPLACE ($decimal(amount) AS amount, $time(transaction_dt) AS transaction_dt)
FROM payload_texts
