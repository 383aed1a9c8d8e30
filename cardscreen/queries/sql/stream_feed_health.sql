SELECT msg_partition, arrived_at::DATE AS day, count(*) AS messages,
       count(reject_reason) AS rejected,
       count(delay) FILTER (msg_key IS DISTINCT FROM card_id) AS miskeyed,
       count(*) FILTER (delay > 3600) AS late, count(*) FILTER (delay < 0) AS future_dated,
       max(delay) AS max_delay
FROM (
    SELECT *, CASE WHEN reject_reason IS NULL
                   THEN date_diff('second', transaction_dt, date_trunc('second', arrived_at))
              END AS delay
    FROM inspected_messages
)
GROUP BY ALL
