SELECT DISTINCT last_postcode, postcode, km FROM postcode_distance WHERE km IS NOT NULL
