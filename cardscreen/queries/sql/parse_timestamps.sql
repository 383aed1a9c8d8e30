SELECT line_no, transaction_dt, $time(transaction_dt) AS parsed_dt FROM card_transactions_stg
