SELECT f[1] AS postcode, $decimal(f[2]) AS lat, $decimal(f[3]) AS lon,
       f[4] AS city, f[5] AS state_name, f[6] AS post_id
FROM (SELECT line_no, string_split(line_text, ',') AS f FROM postcode_lines)
WHERE len(f) >= 6 AND postcode <> '' AND abs(lat) <= 90 AND abs(lon) <= 180
QUALIFY line_no = max(line_no) OVER (PARTITION BY postcode)
