-- The ten district names with the largest sum of yearly rice yields.
SELECT dist_name, CAST(SUM(rice_yield) AS BIGINT) AS Highest_Rice_Yield
FROM district_crop_stats
GROUP BY dist_name
ORDER BY Highest_Rice_Yield DESC NULLS LAST, dist_name ASC NULLS FIRST
LIMIT 10
