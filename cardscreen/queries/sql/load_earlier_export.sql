SELECT 'MEMBER' AS table_name, *, NULL::INT AS score FROM card_member
UNION ALL BY NAME
SELECT 'SCORE' AS table_name, * FROM member_score
