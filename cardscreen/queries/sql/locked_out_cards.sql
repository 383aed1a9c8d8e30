SELECT card_id,
       CASE WHEN card_id NOT IN (SELECT card_id FROM load_history) THEN 'NO_HISTORY'
            WHEN card_id NOT IN (SELECT card_id FROM rank_genuine_transactions) THEN 'NO_GENUINE'
            WHEN card_id NOT IN (
                SELECT r.card_id FROM rank_genuine_transactions r JOIN card_member USING (member_id)
                WHERE ranking = 1) THEN 'NO_HOLDER'
            WHEN card_id NOT IN (SELECT card_id FROM build_profiles) THEN 'NO_SCORE'
            ELSE 'NULL_SCORE' END AS cause,
       count(*) AS messages, sum(amount) AS amount, min(transaction_dt) AS first_dt
FROM decode_messages
WHERE card_id NOT IN (SELECT card_id FROM build_profiles WHERE score IS NOT NULL)
GROUP BY card_id
