WITH rebuilt AS ($like(build_profiles, load_history=reviewed_ledger)),
     merged AS ($like(refresh_profiles, build_profiles=stream_position_update,
                      rebuilt_profiles=rebuilt)),
     ranks AS ($like(rank_genuine_transactions, load_history=reviewed_ledger))
SELECT l.card_id, l.pos_id, l.transaction_dt,
       CASE WHEN l.transaction_dt >= '2023-11-01' OR ranking <= 10 THEN 'LIVE' ELSE 'ARCHIVE' END
           AS tier,
       l.member_id, l.amount, l.postcode, l.status, l.origin, l.previous_status,
       p.ucl, p.postcode AS last_postcode, p.transaction_dt AS last_dt
FROM reviewed_ledger l
LEFT JOIN ranks r USING (card_id, pos_id, transaction_dt)
LEFT JOIN merged p ON p.card_id = l.card_id
