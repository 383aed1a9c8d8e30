SELECT seq, card_id,
       CASE WHEN run_no = 2 AND card_id IN (SELECT card_id FROM profiles_after_first_run) THEN 2
            WHEN card_id IN (SELECT card_id FROM build_profiles) THEN 1
            ELSE 0 END::BIGINT AS profile_version,
       score, ucl, reason, status
FROM score_stream_with_refresh
