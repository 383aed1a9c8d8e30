SELECT * FROM (
    SELECT *, NULL::BIGINT AS seq FROM load_history
    UNION ALL
    SELECT card_id, pos_id, transaction_dt,
           card_id || '~' || pos_id || '~' || strftime(transaction_dt, '%Y-%m-%d %H:%M:%S'),
           member_id, amount, postcode, status, seq
    FROM scored_payments
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY card_id, pos_id, transaction_dt ORDER BY seq DESC NULLS LAST)
