WITH approved AS (
    SELECT seq, pos_id, amount,
           coalesce(postcode, '') AS here, coalesce(last_postcode, '') AS came_from
    FROM scored_payments WHERE status = 'GENUINE'
)
SELECT postcode, count(*) FILTER (here = postcode) AS approved_at,
       count(DISTINCT pos_id) FILTER (here = postcode) AS terminals,
       count(*) FILTER (came_from = postcode) AS approved_after, sum(amount) AS amount
FROM (SELECT here AS postcode, * FROM approved UNION SELECT came_from, * FROM approved)
ANTI JOIN load_postcodes USING (postcode)
GROUP BY postcode
