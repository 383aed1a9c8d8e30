WITH outcomes AS (
    SELECT p.member_id, count(*) FILTER (status = 'GENUINE') AS approved,
           count(*) FILTER (status = 'FRAUD') AS declined,
           coalesce(sum(amount) FILTER (status = 'GENUINE'), 0) AS approved_amount,
           coalesce(sum(amount) FILTER (status = 'FRAUD'), 0) AS declined_amount
    FROM build_profiles p LEFT JOIN scored_payments USING (card_id) GROUP BY ALL
)
SELECT * FROM (
    SELECT member_id, count(*) AS cards, min(score) AS score, coalesce(sum(ucl), 0) AS total_ucl
    FROM build_profiles GROUP BY ALL
) JOIN outcomes USING (member_id)
