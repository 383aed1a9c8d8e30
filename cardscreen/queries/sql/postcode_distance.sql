SELECT seq, last_postcode, m.postcode, $km(a, b) AS km
FROM decode_messages m JOIN lookup_last_position USING (seq)
LEFT JOIN load_postcodes a ON a.postcode = last_postcode
LEFT JOIN load_postcodes b ON b.postcode = m.postcode
