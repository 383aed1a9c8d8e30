SELECT 'card_member' AS table_name, count(*) AS stored_rows FROM card_member
UNION ALL SELECT 'member_score', count(*) FROM member_score
UNION ALL SELECT 'postcodes', count(*) FROM load_postcodes
UNION ALL SELECT 'ledger', count(*) FROM load_history
UNION ALL SELECT 'profiles', count(*) FROM build_profiles
