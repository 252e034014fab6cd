-- Kharif and rabi sorghum production per state and year.
SELECT
    state_name,
    year,
    CAST(SUM(kharif_sorghum_production) AS BIGINT) AS kharif_sorghum_production,
    CAST(SUM(rabi_sorghum_production) AS BIGINT) AS rabi_sorghum_production
FROM district_crop_stats
GROUP BY state_name, year
