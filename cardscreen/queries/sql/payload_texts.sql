SELECT seq, f[1] AS card_id, f[2] AS member_id, f[3] AS amount, f[4] AS postcode, f[5] AS pos_id,
       f[6] AS transaction_dt
FROM (
    SELECT seq, json_extract_string(
        CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^\s*\{') THEN msg_value END,
        ['card_id', 'member_id', 'amount', 'postcode', 'pos_id', 'transaction_dt']) AS f
    FROM pos_messages
)
WHERE f IS NOT NULL
