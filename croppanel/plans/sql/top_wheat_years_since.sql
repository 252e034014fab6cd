-- The ten years since 1990 with the largest national wheat production.
SELECT year, CAST(COALESCE(SUM(wheat_production), 0) AS BIGINT) AS wheat_production
FROM district_crop_stats
WHERE year >= 1990
GROUP BY year
ORDER BY wheat_production DESC NULLS LAST, year ASC NULLS FIRST
LIMIT 10
