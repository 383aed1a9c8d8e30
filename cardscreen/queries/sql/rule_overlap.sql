SELECT low_score, over_ucl, too_fast,
       count(*) AS messages, count(DISTINCT card_id) AS cards, sum(amount) AS amount
FROM scored_payments GROUP BY ALL
