-- Yearly wheat and rice totals of the five states with the most rice overall.
WITH top AS (
    SELECT state_name
    FROM district_crop_stats
    GROUP BY state_name
    ORDER BY CAST(SUM(rice_production) AS BIGINT) DESC NULLS LAST, state_name ASC NULLS FIRST
    LIMIT 5
)
SELECT
    year,
    state_name,
    CAST(SUM(wheat_production) AS BIGINT) AS total_wheat_production,
    CAST(SUM(rice_production) AS BIGINT) AS total_rice_production
FROM district_crop_stats
WHERE state_name IN (SELECT state_name FROM top WHERE state_name IS NOT NULL)
GROUP BY year, state_name
