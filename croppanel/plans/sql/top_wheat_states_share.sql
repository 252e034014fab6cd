-- Top five wheat states with shares of the national total and of the five.
WITH top AS (
    SELECT state_name, CAST(COALESCE(SUM(wheat_production), 0) AS BIGINT) AS wheat_production
    FROM district_crop_stats
    WHERE state_name IS NOT NULL
    GROUP BY state_name
    ORDER BY wheat_production DESC NULLS LAST, state_name ASC NULLS FIRST
    LIMIT 5
)
SELECT
    state_name,
    wheat_production,
    CAST(wheat_production AS DOUBLE) * 100
        / NULLIF((SELECT CAST(SUM(wheat_production) AS DOUBLE) FROM district_crop_stats), 0) AS pct_of_total,
    CAST(wheat_production AS DOUBLE) * 100
        / NULLIF(CAST(SUM(wheat_production) OVER () AS DOUBLE), 0) AS pct_of_top
FROM top
