-- National production per year.
SELECT
    year,
    CAST(COALESCE(SUM(kharif_sorghum_production), 0) AS BIGINT) AS kharif_sorghum_production,
    CAST(COALESCE(SUM(rabi_sorghum_production), 0) AS BIGINT) AS rabi_sorghum_production
FROM district_crop_stats
WHERE year IS NOT NULL
GROUP BY year
