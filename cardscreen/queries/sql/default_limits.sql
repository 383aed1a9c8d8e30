SELECT l.* FROM lookup_limits l LEFT JOIN build_profiles p USING (card_id)
WHERE p.score IS NULL OR p.ucl IS NULL
