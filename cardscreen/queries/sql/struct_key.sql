SELECT card_id, pos_id, transaction_dt, count(*) AS lines FROM valid_history_rows GROUP BY ALL
