SELECT seq, card_id,
       CASE WHEN seq IN (SELECT seq FROM first_run_verdicts) THEN 1 ELSE 2 END AS run_no,
       reason, status
FROM scored_payments
