-- The ten years with the largest wheat production in Uttar Pradesh.
SELECT year, CAST(COALESCE(SUM(wheat_production), 0) AS BIGINT) AS wheat_production
FROM district_crop_stats
WHERE state_name = 'Uttar Pradesh' AND year IS NOT NULL
GROUP BY year
ORDER BY wheat_production DESC NULLS LAST, year ASC NULLS FIRST
LIMIT 10
