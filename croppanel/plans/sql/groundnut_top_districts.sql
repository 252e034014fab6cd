-- The ten district names with the highest groundnut production in 1996.
SELECT dist_name AS districts, CAST(SUM(groundnut_production) AS BIGINT) AS highest_groundnut_production
FROM district_crop_stats
WHERE year = 1996
GROUP BY dist_name
ORDER BY highest_groundnut_production DESC NULLS LAST, districts ASC NULLS FIRST
LIMIT 10
