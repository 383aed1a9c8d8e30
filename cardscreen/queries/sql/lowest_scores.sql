SELECT member_id, min(score) AS score FROM member_score WHERE member_id IS NOT NULL GROUP BY ALL
