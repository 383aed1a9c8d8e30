WITH scored AS (
    SELECT coalesce(score, 0) AS min_score, count(*) FILTER (status = 'FRAUD') AS fraud,
           count(*) FILTER (status = 'GENUINE') AS genuine
    FROM load_history LEFT JOIN lowest_scores USING (member_id)
    WHERE status IN ('GENUINE', 'FRAUD') GROUP BY ALL
)
SELECT min_score,
       (sum(fraud) OVER (ORDER BY min_score) - fraud)::BIGINT AS fraud_stopped,
       (sum(genuine) OVER (ORDER BY min_score) - genuine)::BIGINT AS genuine_stopped,
       fraud_stopped / nullif(sum(fraud) OVER (), 0) AS fraud_share,
       genuine_stopped / nullif(sum(genuine) OVER (), 0) AS genuine_share
FROM scored
