-- The ten states with the largest oilseed area over all years.
SELECT state_name, CAST(SUM(oilseeds_area) AS BIGINT) AS total_oilseeds_area
FROM district_crop_stats
GROUP BY state_name
ORDER BY total_oilseeds_area DESC NULLS LAST, state_name ASC NULLS FIRST
LIMIT 10
