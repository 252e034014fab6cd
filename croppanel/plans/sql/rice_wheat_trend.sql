-- National production per year.
SELECT
    year,
    CAST(COALESCE(SUM(rice_production), 0) AS BIGINT) AS rice_production,
    CAST(COALESCE(SUM(wheat_production), 0) AS BIGINT) AS wheat_production
FROM district_crop_stats
WHERE year IS NOT NULL
GROUP BY year
