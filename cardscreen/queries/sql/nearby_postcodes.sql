SELECT a.postcode AS centre, b.*
FROM active_postcodes a JOIN active_postcodes b ON $km(a, b) <= 10
