WITH stops AS (
    SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY transaction_dt, pos_id) AS stop
    FROM located_ledger WHERE status = 'GENUINE'
)
SELECT b.card_id, b.pos_id, b.transaction_dt, a.postcode AS from_postcode, b.postcode,
       date_diff('second', a.transaction_dt, b.transaction_dt) AS seconds,
       $km(a, b) AS km, $speed(a, b) AS speed, speed > 0.25 AS too_fast
FROM stops a JOIN stops b ON b.card_id = a.card_id AND b.stop = a.stop + 1
