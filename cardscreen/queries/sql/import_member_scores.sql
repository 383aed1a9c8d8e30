SELECT * FROM member_score_next
