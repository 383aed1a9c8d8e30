WITH remaining AS (SELECT * FROM decode_messages ANTI JOIN first_run_verdicts USING (seq))
SELECT seq, card_id, 1 AS run_no, score, ucl, reason, status FROM first_run_verdicts
UNION ALL
SELECT seq, card_id, 2, score, ucl, reason, status
FROM ($like(scored_payments, decode_messages=remaining, build_profiles=profiles_after_first_run))
