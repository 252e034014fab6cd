-- Groundnut production of every district name in 2020.
SELECT dist_name AS districts, CAST(SUM(groundnut_production) AS BIGINT) AS highest_groundnut_production
FROM district_crop_stats
WHERE year = 2020
GROUP BY dist_name
