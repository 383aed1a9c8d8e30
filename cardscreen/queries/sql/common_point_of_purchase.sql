WITH visits AS (
    SELECT *, date_diff('second', transaction_dt,
                        min(transaction_dt) FILTER (status = 'FRAUD') OVER (PARTITION BY card_id))
                  BETWEEN 1 AND 2592000 AS exposed
    FROM load_history
)
SELECT pos_id, count(DISTINCT card_id) AS visitors,
       count(DISTINCT card_id) FILTER (exposed) AS victims, victims / visitors AS victim_share,
       min(transaction_dt) FILTER (exposed) AS exposed_from,
       max(transaction_dt) FILTER (exposed) AS exposed_to
FROM visits WHERE status = 'GENUINE' GROUP BY pos_id HAVING victims >= 3
