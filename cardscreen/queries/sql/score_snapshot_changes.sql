SELECT member_id, o.score AS old_score, n.score AS new_score,
       CASE WHEN o.member_id IS NULL THEN 'ADDED' WHEN n.member_id IS NULL THEN 'REMOVED'
            WHEN o.score IS DISTINCT FROM n.score THEN 'CHANGED' END AS change,
       CASE WHEN coalesce(o.score, 0) >= 200 AND coalesce(n.score, 0) < 200 THEN 'BLOCKED'
            WHEN coalesce(o.score, 0) < 200 AND coalesce(n.score, 0) >= 200 THEN 'UNBLOCKED'
            ELSE 'NONE' END AS effect
FROM lowest_scores o
FULL JOIN ($like(lowest_scores, member_score=member_score_next)) n USING (member_id)
WHERE change IS NOT NULL
