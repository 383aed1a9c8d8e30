SELECT card_id,
       coalesce(n.card_purchase_dt, o.card_purchase_dt) AS card_purchase_dt,
       coalesce(n.transaction_dt, o.transaction_dt) AS transaction_dt,
       coalesce(n.member_id, o.member_id) AS member_id,
       coalesce(n.member_joining_dt, o.member_joining_dt) AS member_joining_dt,
       coalesce(n.country, o.country) AS country, coalesce(n.city, o.city) AS city,
       coalesce(n.ucl, o.ucl) AS ucl, coalesce(n.postcode, o.postcode) AS postcode,
       coalesce(n.score, o.score) AS score,
       CASE WHEN n.card_id IS NULL THEN 'KEPT' WHEN o.card_id IS NULL THEN 'INSERTED'
            ELSE 'UPDATED' END AS change
FROM build_profiles o FULL JOIN rebuilt_profiles n USING (card_id)
