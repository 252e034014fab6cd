-- National production per year.
SELECT
    year,
    CAST(COALESCE(SUM(pearl_millet_production), 0) AS BIGINT) AS pearl_millet_production,
    CAST(COALESCE(SUM(finger_millet_production), 0) AS BIGINT) AS finger_millet_production
FROM district_crop_stats
WHERE year IS NOT NULL
GROUP BY year
