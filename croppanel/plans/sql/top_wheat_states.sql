-- The 5 states with the largest all-time wheat production; null states left out.
SELECT state_name, CAST(COALESCE(SUM(wheat_production), 0) AS BIGINT) AS wheat_production
FROM district_crop_stats
WHERE state_name IS NOT NULL
GROUP BY state_name
ORDER BY wheat_production DESC NULLS LAST, state_name ASC NULLS FIRST
LIMIT 5
