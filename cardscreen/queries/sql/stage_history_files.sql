SELECT line_no, file_name, f[1] AS card_id, f[2] AS member_id, $decimal(f[3]) AS amount,
       f[4] AS postcode, f[5] AS pos_id, f[6] AS transaction_dt, f[7] AS status
FROM (
    SELECT line_no, file_name, [nullif(field, '\N') FOR field IN string_split(line_text, ',')] AS f
    FROM history_file_lines
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
)
