-- Rows, first and last year and each crop's production over the whole table.
SELECT
    COUNT(*) AS rows,
    MAX(year) AS max_year,
    MIN(year) AS min_year,
    CAST(SUM(rice_production) AS BIGINT) AS rice_production,
    CAST(SUM(wheat_production) AS BIGINT) AS wheat_production,
    CAST(SUM(kharif_sorghum_production) AS BIGINT) AS kharif_sorghum_production,
    CAST(SUM(rabi_sorghum_production) AS BIGINT) AS rabi_sorghum_production,
    CAST(SUM(sorghum_production) AS BIGINT) AS sorghum_production,
    CAST(SUM(pearl_millet_production) AS BIGINT) AS pearl_millet_production,
    CAST(SUM(maize_production) AS BIGINT) AS maize_production,
    CAST(SUM(finger_millet_production) AS BIGINT) AS finger_millet_production,
    CAST(SUM(groundnut_production) AS BIGINT) AS groundnut_production,
    CAST(SUM(sunflower_production) AS BIGINT) AS sunflower_production,
    CAST(SUM(soyabean_production) AS BIGINT) AS soyabean_production,
    CAST(SUM(oilseeds_production) AS BIGINT) AS oilseeds_production,
    CAST(SUM(sugarcane_production) AS BIGINT) AS sugarcane_production,
    CAST(SUM(cotton_production) AS BIGINT) AS cotton_production
FROM district_crop_stats
