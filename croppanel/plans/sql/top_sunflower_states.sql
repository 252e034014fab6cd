-- The 7 states with the largest all-time sunflower production; null states left out.
SELECT state_name, CAST(COALESCE(SUM(sunflower_production), 0) AS BIGINT) AS sunflower_production
FROM district_crop_stats
WHERE state_name IS NOT NULL
GROUP BY state_name
ORDER BY sunflower_production DESC NULLS LAST, state_name ASC NULLS FIRST
LIMIT 7
