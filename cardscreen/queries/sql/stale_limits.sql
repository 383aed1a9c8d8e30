SELECT card_id, p.ucl AS stored_ucl, l.ucl AS current_ucl, l.ucl - coalesce(p.ucl, 0) AS shift
FROM build_profiles p JOIN ($like(card_limits, load_history=stream_ledger_upsert)) l USING (card_id)
WHERE abs(shift) > 0.25 * abs(coalesce(p.ucl, 0)) + 0.005
