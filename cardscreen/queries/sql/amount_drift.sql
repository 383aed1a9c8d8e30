WITH amounts AS (
    SELECT *, len([edge FOR edge IN [0, 10, 25, 50, 100, 250, 1000] IF amount > edge]) AS bin
    FROM (
        SELECT false AS streamed, state_name, amount FROM located_ledger
        WHERE status = 'GENUINE' AND amount IS NOT NULL
        UNION ALL
        SELECT true, coalesce(state_name, 'UNKNOWN'), amount
        FROM decode_messages LEFT JOIN load_postcodes USING (postcode)
    )
), states AS (
    SELECT state_name, count(*) FILTER (NOT streamed) AS history_rows,
           count(*) FILTER (streamed) AS stream_rows
    FROM amounts GROUP BY ALL HAVING history_rows > 0 AND stream_rows > 0
), shares AS (
    SELECT state_name, history_rows, stream_rows,
           (count(*) FILTER (NOT streamed) + 1) / (history_rows + 8) AS was,
           (count(*) FILTER (streamed) + 1) / (stream_rows + 8) AS now
    FROM (SELECT *, unnest(range(8)) AS bin FROM states) LEFT JOIN amounts USING (state_name, bin)
    GROUP BY state_name, history_rows, stream_rows, bin
)
SELECT state_name, history_rows, stream_rows, sum((now - was) * ln(now / was)) AS psi
FROM shares GROUP BY ALL
