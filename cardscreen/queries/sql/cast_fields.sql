SELECT seq, $decimal(j.amount) AS amount FROM payload_texts j WHERE j.amount IS NOT NULL
