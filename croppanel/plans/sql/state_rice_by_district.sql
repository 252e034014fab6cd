-- Rice production of every district name of West Bengal.
SELECT dist_name, CAST(COALESCE(SUM(rice_production), 0) AS BIGINT) AS rice_production
FROM district_crop_stats
WHERE state_name = 'West Bengal' AND dist_name IS NOT NULL
GROUP BY dist_name
