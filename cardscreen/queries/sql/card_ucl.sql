SELECT card_id, ucl FROM card_limits WHERE ucl IS NOT NULL
