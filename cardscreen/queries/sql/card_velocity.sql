SELECT card_id, pos_id, transaction_dt,
       count(*) OVER last_hour AS payments_1h, count(*) OVER last_day AS payments_24h,
       coalesce(sum(amount) FILTER (amount > 0) OVER last_day, 0) AS amount_24h,
       max(amount) OVER last_day AS max_amount_24h,
       count(DISTINCT pos_id) OVER last_day AS terminals_24h
FROM load_history
WINDOW last_hour AS (
           PARTITION BY card_id ORDER BY epoch(transaction_dt)
           RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING),
       last_day AS (
           PARTITION BY card_id ORDER BY epoch(transaction_dt)
           RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING)
