"""Analytics on the ledger and screening verdicts, for rule tuning and fraud investigation."""
