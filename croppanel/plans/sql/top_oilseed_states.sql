-- The 5 states with the largest all-time oilseeds production; null states left out.
SELECT state_name, CAST(COALESCE(SUM(oilseeds_production), 0) AS BIGINT) AS oilseeds_production
FROM district_crop_stats
WHERE state_name IS NOT NULL
GROUP BY state_name
ORDER BY oilseeds_production DESC NULLS LAST, state_name ASC NULLS FIRST
LIMIT 5
