-- Total area, mean area and mean yield of every crop.
SELECT 'rice' AS crop, CAST(SUM(rice_area) AS BIGINT) AS total_area, AVG(rice_area) AS avg_area, AVG(rice_yield) AS avg_yield FROM district_crop_stats
UNION ALL
SELECT 'wheat' AS crop, CAST(SUM(wheat_area) AS BIGINT) AS total_area, AVG(wheat_area) AS avg_area, AVG(wheat_yield) AS avg_yield FROM district_crop_stats
UNION ALL
SELECT 'kharif_sorghum' AS crop, CAST(SUM(kharif_sorghum_area) AS BIGINT) AS total_area, AVG(kharif_sorghum_area) AS avg_area, AVG(kharif_sorghum_yield) AS avg_yield FROM district_crop_stats
UNION ALL
SELECT 'rabi_sorghum' AS crop, CAST(SUM(rabi_sorghum_area) AS BIGINT) AS total_area, AVG(rabi_sorghum_area) AS avg_area, AVG(rabi_sorghum_yield) AS avg_yield FROM district_crop_stats
UNION ALL
SELECT 'sorghum' AS crop, CAST(SUM(sorghum_area) AS BIGINT) AS total_area, AVG(sorghum_area) AS avg_area, AVG(sorghum_yield) AS avg_yield FROM district_crop_stats
UNION ALL
SELECT 'pearl_millet' AS crop, CAST(SUM(pearl_millet_area) AS BIGINT) AS total_area, AVG(pearl_millet_area) AS avg_area, AVG(pearl_millet_yield) AS avg_yield FROM district_crop_stats
UNION ALL
SELECT 'maize' AS crop, CAST(SUM(maize_area) AS BIGINT) AS total_area, AVG(maize_area) AS avg_area, AVG(maize_yield) AS avg_yield FROM district_crop_stats
UNION ALL
SELECT 'finger_millet' AS crop, CAST(SUM(finger_millet_area) AS BIGINT) AS total_area, AVG(finger_millet_area) AS avg_area, AVG(finger_millet_yield) AS avg_yield FROM district_crop_stats
UNION ALL
SELECT 'groundnut' AS crop, CAST(SUM(groundnut_area) AS BIGINT) AS total_area, AVG(groundnut_area) AS avg_area, AVG(groundnut_yield) AS avg_yield FROM district_crop_stats
UNION ALL
SELECT 'sunflower' AS crop, CAST(SUM(sunflower_area) AS BIGINT) AS total_area, AVG(sunflower_area) AS avg_area, AVG(sunflower_yield) AS avg_yield FROM district_crop_stats
UNION ALL
SELECT 'soyabean' AS crop, CAST(SUM(soyabean_area) AS BIGINT) AS total_area, AVG(soyabean_area) AS avg_area, AVG(soyabean_yield) AS avg_yield FROM district_crop_stats
UNION ALL
SELECT 'oilseeds' AS crop, CAST(SUM(oilseeds_area) AS BIGINT) AS total_area, AVG(oilseeds_area) AS avg_area, AVG(oilseeds_yield) AS avg_yield FROM district_crop_stats
UNION ALL
SELECT 'sugarcane' AS crop, CAST(SUM(sugarcane_area) AS BIGINT) AS total_area, AVG(sugarcane_area) AS avg_area, AVG(sugarcane_yield) AS avg_yield FROM district_crop_stats
UNION ALL
SELECT 'cotton' AS crop, CAST(SUM(cotton_area) AS BIGINT) AS total_area, AVG(cotton_area) AS avg_area, AVG(cotton_yield) AS avg_yield FROM district_crop_stats
