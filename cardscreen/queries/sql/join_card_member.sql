SELECT l.card_id, pos_id, transaction_dt, member_id, card_purchase_dt, member_joining_dt,
       country, city
FROM latest_transaction l JOIN card_member m USING (member_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY l.card_id, pos_id
    ORDER BY m.card_id IS DISTINCT FROM l.card_id, m.card_id,
             card_purchase_dt, member_joining_dt, country, city)
