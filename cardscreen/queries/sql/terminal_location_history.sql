WITH moves AS (
    SELECT *, postcode IS DISTINCT FROM
              lag(postcode) OVER (PARTITION BY pos_id ORDER BY transaction_dt, card_id) AS moved
    FROM located_ledger WHERE lat IS NOT NULL
), stays AS (
    SELECT pos_id, stay_no, postcode, lat, lon, min(transaction_dt) AS since, count(*) AS payments
    FROM (
        SELECT *, sum(moved::INT) OVER (PARTITION BY pos_id ORDER BY transaction_dt, card_id)::INT
                      AS stay_no
        FROM moves
    ) GROUP BY ALL
)
SELECT s.pos_id, s.stay_no, s.postcode, s.since AS valid_from, n.since AS valid_to, s.payments,
       $km(p, s) AS moved_km
FROM stays s
LEFT JOIN stays p ON p.pos_id = s.pos_id AND p.stay_no = s.stay_no - 1
LEFT JOIN stays n ON n.pos_id = s.pos_id AND n.stay_no = s.stay_no + 1
