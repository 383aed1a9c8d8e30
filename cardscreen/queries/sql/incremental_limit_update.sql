SELECT card_id, delivered_rows, o.ucl AS old_ucl, n.ucl AS new_ucl
FROM (SELECT card_id, count(*) AS delivered_rows FROM valid_delivered_rows GROUP BY card_id)
LEFT JOIN card_limits o USING (card_id)
LEFT JOIN ($like(card_limits, load_history=load_history_files)) n USING (card_id)
