-- Year-over-year cotton growth in the five states producing the most cotton.
WITH top AS (
    SELECT state_name
    FROM district_crop_stats
    WHERE state_name IS NOT NULL
    GROUP BY state_name
    ORDER BY CAST(SUM(cotton_production) AS BIGINT) DESC NULLS LAST, state_name ASC NULLS FIRST
    LIMIT 5
),
yearly AS (
    SELECT state_name, year, CAST(SUM(cotton_production) AS BIGINT) AS total_cotton_production
    FROM district_crop_stats
    WHERE state_name IN (SELECT state_name FROM top) AND year IS NOT NULL
    GROUP BY state_name, year
)
SELECT
    y.state_name,
    y.year,
    y.total_cotton_production,
    CAST(y.total_cotton_production - p.total_cotton_production AS DOUBLE) * 100
        / NULLIF(CAST(p.total_cotton_production AS DOUBLE), 0) AS growth_pct
FROM yearly y
LEFT JOIN yearly p ON p.state_name = y.state_name AND p.year = y.year - 1
