-- National production per year.
SELECT
    year,
    CAST(COALESCE(SUM(sugarcane_production), 0) AS BIGINT) AS sugarcane_production
FROM district_crop_stats
WHERE year IS NOT NULL
GROUP BY year
