-- Yearly wheat and rice totals over the latest ten years for that period's top five rice states.
WITH bounds AS (
    SELECT MAX(year) AS latest FROM district_crop_stats
),
recent AS (
    SELECT s.* FROM district_crop_stats s, bounds b
    WHERE s.year >= b.latest - 9 AND s.year <= b.latest
),
top AS (
    SELECT state_name
    FROM recent
    WHERE state_name IS NOT NULL
    GROUP BY state_name
    ORDER BY CAST(SUM(rice_production) AS BIGINT) DESC NULLS LAST, state_name ASC NULLS FIRST
    LIMIT 5
)
SELECT
    year,
    state_name,
    CAST(SUM(wheat_production) AS BIGINT) AS total_wheat_production,
    CAST(SUM(rice_production) AS BIGINT) AS total_rice_production
FROM recent
WHERE state_name IN (SELECT state_name FROM top)
GROUP BY year, state_name
