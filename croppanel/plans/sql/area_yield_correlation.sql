-- Pearson r between area and yield for each crop over all rows.
SELECT 'rice' AS crop, CAST(regr_count(rice_yield, rice_area) AS BIGINT) AS n, regr_sxy(rice_yield, rice_area) / NULLIF(SQRT(regr_sxx(rice_yield, rice_area) * regr_syy(rice_yield, rice_area)), 0) AS correlation FROM district_crop_stats
UNION ALL
SELECT 'wheat' AS crop, CAST(regr_count(wheat_yield, wheat_area) AS BIGINT) AS n, regr_sxy(wheat_yield, wheat_area) / NULLIF(SQRT(regr_sxx(wheat_yield, wheat_area) * regr_syy(wheat_yield, wheat_area)), 0) AS correlation FROM district_crop_stats
UNION ALL
SELECT 'kharif_sorghum' AS crop, CAST(regr_count(kharif_sorghum_yield, kharif_sorghum_area) AS BIGINT) AS n, regr_sxy(kharif_sorghum_yield, kharif_sorghum_area) / NULLIF(SQRT(regr_sxx(kharif_sorghum_yield, kharif_sorghum_area) * regr_syy(kharif_sorghum_yield, kharif_sorghum_area)), 0) AS correlation FROM district_crop_stats
UNION ALL
SELECT 'rabi_sorghum' AS crop, CAST(regr_count(rabi_sorghum_yield, rabi_sorghum_area) AS BIGINT) AS n, regr_sxy(rabi_sorghum_yield, rabi_sorghum_area) / NULLIF(SQRT(regr_sxx(rabi_sorghum_yield, rabi_sorghum_area) * regr_syy(rabi_sorghum_yield, rabi_sorghum_area)), 0) AS correlation FROM district_crop_stats
UNION ALL
SELECT 'sorghum' AS crop, CAST(regr_count(sorghum_yield, sorghum_area) AS BIGINT) AS n, regr_sxy(sorghum_yield, sorghum_area) / NULLIF(SQRT(regr_sxx(sorghum_yield, sorghum_area) * regr_syy(sorghum_yield, sorghum_area)), 0) AS correlation FROM district_crop_stats
UNION ALL
SELECT 'pearl_millet' AS crop, CAST(regr_count(pearl_millet_yield, pearl_millet_area) AS BIGINT) AS n, regr_sxy(pearl_millet_yield, pearl_millet_area) / NULLIF(SQRT(regr_sxx(pearl_millet_yield, pearl_millet_area) * regr_syy(pearl_millet_yield, pearl_millet_area)), 0) AS correlation FROM district_crop_stats
UNION ALL
SELECT 'maize' AS crop, CAST(regr_count(maize_yield, maize_area) AS BIGINT) AS n, regr_sxy(maize_yield, maize_area) / NULLIF(SQRT(regr_sxx(maize_yield, maize_area) * regr_syy(maize_yield, maize_area)), 0) AS correlation FROM district_crop_stats
UNION ALL
SELECT 'finger_millet' AS crop, CAST(regr_count(finger_millet_yield, finger_millet_area) AS BIGINT) AS n, regr_sxy(finger_millet_yield, finger_millet_area) / NULLIF(SQRT(regr_sxx(finger_millet_yield, finger_millet_area) * regr_syy(finger_millet_yield, finger_millet_area)), 0) AS correlation FROM district_crop_stats
UNION ALL
SELECT 'groundnut' AS crop, CAST(regr_count(groundnut_yield, groundnut_area) AS BIGINT) AS n, regr_sxy(groundnut_yield, groundnut_area) / NULLIF(SQRT(regr_sxx(groundnut_yield, groundnut_area) * regr_syy(groundnut_yield, groundnut_area)), 0) AS correlation FROM district_crop_stats
UNION ALL
SELECT 'sunflower' AS crop, CAST(regr_count(sunflower_yield, sunflower_area) AS BIGINT) AS n, regr_sxy(sunflower_yield, sunflower_area) / NULLIF(SQRT(regr_sxx(sunflower_yield, sunflower_area) * regr_syy(sunflower_yield, sunflower_area)), 0) AS correlation FROM district_crop_stats
UNION ALL
SELECT 'soyabean' AS crop, CAST(regr_count(soyabean_yield, soyabean_area) AS BIGINT) AS n, regr_sxy(soyabean_yield, soyabean_area) / NULLIF(SQRT(regr_sxx(soyabean_yield, soyabean_area) * regr_syy(soyabean_yield, soyabean_area)), 0) AS correlation FROM district_crop_stats
UNION ALL
SELECT 'oilseeds' AS crop, CAST(regr_count(oilseeds_yield, oilseeds_area) AS BIGINT) AS n, regr_sxy(oilseeds_yield, oilseeds_area) / NULLIF(SQRT(regr_sxx(oilseeds_yield, oilseeds_area) * regr_syy(oilseeds_yield, oilseeds_area)), 0) AS correlation FROM district_crop_stats
UNION ALL
SELECT 'sugarcane' AS crop, CAST(regr_count(sugarcane_yield, sugarcane_area) AS BIGINT) AS n, regr_sxy(sugarcane_yield, sugarcane_area) / NULLIF(SQRT(regr_sxx(sugarcane_yield, sugarcane_area) * regr_syy(sugarcane_yield, sugarcane_area)), 0) AS correlation FROM district_crop_stats
UNION ALL
SELECT 'cotton' AS crop, CAST(regr_count(cotton_yield, cotton_area) AS BIGINT) AS n, regr_sxy(cotton_yield, cotton_area) / NULLIF(SQRT(regr_sxx(cotton_yield, cotton_area) * regr_syy(cotton_yield, cotton_area)), 0) AS correlation FROM district_crop_stats
