WITH gone AS (FROM card_member EXCEPT FROM card_member_next),
     come AS (FROM card_member_next EXCEPT FROM card_member)
SELECT *, CASE WHEN EXISTS (FROM come c WHERE c.card_id = g.card_id AND c.member_id = g.member_id)
               THEN 'UPDATE_BEFORE' ELSE 'DELETE' END AS change
FROM gone g
UNION ALL
SELECT *, CASE WHEN EXISTS (FROM gone g WHERE c.card_id = g.card_id AND c.member_id = g.member_id)
               THEN 'UPDATE_AFTER' ELSE 'INSERT' END
FROM come c
