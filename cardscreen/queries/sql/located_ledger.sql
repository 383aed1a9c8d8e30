SELECT l.*, z.lat, z.lon,
       coalesce(z.state_name, 'UNKNOWN') AS state_name, coalesce(z.city, 'UNKNOWN') AS city
FROM load_history l LEFT JOIN load_postcodes z USING (postcode)
