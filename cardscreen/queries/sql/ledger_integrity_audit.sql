WITH failures AS (
    SELECT 'BAD_STATUS' AS check_name, card_id FROM load_history
    WHERE coalesce(status, '') NOT IN ('GENUINE', 'FRAUD')
    UNION ALL SELECT 'NO_AMOUNT', card_id FROM load_history WHERE amount IS NULL
    UNION ALL SELECT 'NON_POSITIVE_AMOUNT', card_id FROM load_history WHERE amount <= 0
    UNION ALL SELECT 'UNKNOWN_CARD', card_id FROM load_history ANTI JOIN card_member USING (card_id)
    UNION ALL SELECT 'UNKNOWN_MEMBER', card_id
    FROM load_history ANTI JOIN card_member USING (member_id)
    UNION ALL SELECT 'WRONG_HOLDER', card_id
    FROM load_history ANTI JOIN card_member USING (card_id, member_id)
    WHERE card_id IN (SELECT card_id FROM card_member)
      AND member_id IN (SELECT member_id FROM card_member)
    UNION ALL SELECT 'NO_SCORE', card_id
    FROM load_history LEFT JOIN lowest_scores USING (member_id) WHERE score IS NULL
    UNION ALL SELECT 'UNKNOWN_POSTCODE', card_id FROM located_ledger WHERE lat IS NULL
)
SELECT check_name, count(card_id) AS failed_rows, count(DISTINCT card_id) AS failed_cards,
       count(card_id) / (SELECT nullif(count(*), 0) FROM load_history) AS failed_share
FROM (
    SELECT unnest(['BAD_STATUS', 'NO_AMOUNT', 'NON_POSITIVE_AMOUNT', 'UNKNOWN_CARD',
                   'UNKNOWN_MEMBER', 'WRONG_HOLDER', 'NO_SCORE', 'UNKNOWN_POSTCODE']) AS check_name
) LEFT JOIN failures USING (check_name)
GROUP BY check_name
