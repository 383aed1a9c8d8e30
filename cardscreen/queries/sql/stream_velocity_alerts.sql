SELECT card_id, time_bucket(INTERVAL 5 MINUTE, transaction_dt) - to_minutes(back) AS window_start,
       count(*) AS messages, count(DISTINCT pos_id) AS terminals, sum(amount) AS amount
FROM (SELECT *, unnest([0, 5]) AS back FROM decode_messages)
GROUP BY ALL HAVING messages >= 4
