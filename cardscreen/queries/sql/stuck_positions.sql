SELECT card_id, last_postcode, last_dt, count(*) AS declines, count(DISTINCT postcode) AS postcodes,
       sum(amount) AS amount,
       max(abs(date_diff('second', last_dt, transaction_dt))) AS seconds_blocked
FROM scored_payments WHERE reason = 'SPEED' GROUP BY ALL HAVING declines >= 2
