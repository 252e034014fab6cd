-- Distinct district codes and names per state as stored, with row counts.
SELECT state_name, COUNT(DISTINCT dist_code) AS n_codes, COUNT(DISTINCT dist_name) AS n_names, COUNT(*) AS rows
FROM district_crop_stats
GROUP BY state_name
