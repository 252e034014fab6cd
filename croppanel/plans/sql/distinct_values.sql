-- Every distinct value of every raw column as text, with its row count.
SELECT 'dist_code' AS "column", CAST(dist_code AS VARCHAR) AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CAST(dist_code AS VARCHAR)
UNION ALL
SELECT 'year' AS "column", CAST(year AS VARCHAR) AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CAST(year AS VARCHAR)
UNION ALL
SELECT 'state_code' AS "column", CAST(state_code AS VARCHAR) AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CAST(state_code AS VARCHAR)
UNION ALL
SELECT 'state_name' AS "column", CAST(state_name AS VARCHAR) AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CAST(state_name AS VARCHAR)
UNION ALL
SELECT 'dist_name' AS "column", CAST(dist_name AS VARCHAR) AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CAST(dist_name AS VARCHAR)
UNION ALL
SELECT 'rice_area' AS "column", CASE WHEN CAST(rice_area AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(rice_area AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(rice_area AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(rice_area AS VARCHAR) END
UNION ALL
SELECT 'rice_production' AS "column", CASE WHEN CAST(rice_production AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(rice_production AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(rice_production AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(rice_production AS VARCHAR) END
UNION ALL
SELECT 'rice_yield' AS "column", CASE WHEN CAST(rice_yield AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(rice_yield AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(rice_yield AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(rice_yield AS VARCHAR) END
UNION ALL
SELECT 'wheat_area' AS "column", CASE WHEN CAST(wheat_area AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(wheat_area AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(wheat_area AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(wheat_area AS VARCHAR) END
UNION ALL
SELECT 'wheat_production' AS "column", CASE WHEN CAST(wheat_production AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(wheat_production AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(wheat_production AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(wheat_production AS VARCHAR) END
UNION ALL
SELECT 'wheat_yield' AS "column", CASE WHEN CAST(wheat_yield AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(wheat_yield AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(wheat_yield AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(wheat_yield AS VARCHAR) END
UNION ALL
SELECT 'kharif_sorghum_area' AS "column", CASE WHEN CAST(kharif_sorghum_area AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(kharif_sorghum_area AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(kharif_sorghum_area AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(kharif_sorghum_area AS VARCHAR) END
UNION ALL
SELECT 'kharif_sorghum_production' AS "column", CASE WHEN CAST(kharif_sorghum_production AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(kharif_sorghum_production AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(kharif_sorghum_production AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(kharif_sorghum_production AS VARCHAR) END
UNION ALL
SELECT 'kharif_sorghum_yield' AS "column", CASE WHEN CAST(kharif_sorghum_yield AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(kharif_sorghum_yield AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(kharif_sorghum_yield AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(kharif_sorghum_yield AS VARCHAR) END
UNION ALL
SELECT 'rabi_sorghum_area' AS "column", CASE WHEN CAST(rabi_sorghum_area AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(rabi_sorghum_area AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(rabi_sorghum_area AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(rabi_sorghum_area AS VARCHAR) END
UNION ALL
SELECT 'rabi_sorghum_production' AS "column", CASE WHEN CAST(rabi_sorghum_production AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(rabi_sorghum_production AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(rabi_sorghum_production AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(rabi_sorghum_production AS VARCHAR) END
UNION ALL
SELECT 'rabi_sorghum_yield' AS "column", CASE WHEN CAST(rabi_sorghum_yield AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(rabi_sorghum_yield AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(rabi_sorghum_yield AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(rabi_sorghum_yield AS VARCHAR) END
UNION ALL
SELECT 'sorghum_area' AS "column", CASE WHEN CAST(sorghum_area AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(sorghum_area AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(sorghum_area AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(sorghum_area AS VARCHAR) END
UNION ALL
SELECT 'sorghum_production' AS "column", CASE WHEN CAST(sorghum_production AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(sorghum_production AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(sorghum_production AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(sorghum_production AS VARCHAR) END
UNION ALL
SELECT 'sorghum_yield' AS "column", CASE WHEN CAST(sorghum_yield AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(sorghum_yield AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(sorghum_yield AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(sorghum_yield AS VARCHAR) END
UNION ALL
SELECT 'pearl_millet_area' AS "column", CASE WHEN CAST(pearl_millet_area AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(pearl_millet_area AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(pearl_millet_area AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(pearl_millet_area AS VARCHAR) END
UNION ALL
SELECT 'pearl_millet_production' AS "column", CASE WHEN CAST(pearl_millet_production AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(pearl_millet_production AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(pearl_millet_production AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(pearl_millet_production AS VARCHAR) END
UNION ALL
SELECT 'pearl_millet_yield' AS "column", CASE WHEN CAST(pearl_millet_yield AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(pearl_millet_yield AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(pearl_millet_yield AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(pearl_millet_yield AS VARCHAR) END
UNION ALL
SELECT 'maize_area' AS "column", CASE WHEN CAST(maize_area AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(maize_area AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(maize_area AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(maize_area AS VARCHAR) END
UNION ALL
SELECT 'maize_production' AS "column", CASE WHEN CAST(maize_production AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(maize_production AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(maize_production AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(maize_production AS VARCHAR) END
UNION ALL
SELECT 'maize_yield' AS "column", CASE WHEN CAST(maize_yield AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(maize_yield AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(maize_yield AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(maize_yield AS VARCHAR) END
UNION ALL
SELECT 'finger_millet_area' AS "column", CASE WHEN CAST(finger_millet_area AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(finger_millet_area AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(finger_millet_area AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(finger_millet_area AS VARCHAR) END
UNION ALL
SELECT 'finger_millet_production' AS "column", CASE WHEN CAST(finger_millet_production AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(finger_millet_production AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(finger_millet_production AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(finger_millet_production AS VARCHAR) END
UNION ALL
SELECT 'finger_millet_yield' AS "column", CASE WHEN CAST(finger_millet_yield AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(finger_millet_yield AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(finger_millet_yield AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(finger_millet_yield AS VARCHAR) END
UNION ALL
SELECT 'groundnut_area' AS "column", CASE WHEN CAST(groundnut_area AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(groundnut_area AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(groundnut_area AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(groundnut_area AS VARCHAR) END
UNION ALL
SELECT 'groundnut_production' AS "column", CASE WHEN CAST(groundnut_production AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(groundnut_production AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(groundnut_production AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(groundnut_production AS VARCHAR) END
UNION ALL
SELECT 'groundnut_yield' AS "column", CASE WHEN CAST(groundnut_yield AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(groundnut_yield AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(groundnut_yield AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(groundnut_yield AS VARCHAR) END
UNION ALL
SELECT 'sunflower_area' AS "column", CASE WHEN CAST(sunflower_area AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(sunflower_area AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(sunflower_area AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(sunflower_area AS VARCHAR) END
UNION ALL
SELECT 'sunflower_production' AS "column", CASE WHEN CAST(sunflower_production AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(sunflower_production AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(sunflower_production AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(sunflower_production AS VARCHAR) END
UNION ALL
SELECT 'sunflower_yield' AS "column", CASE WHEN CAST(sunflower_yield AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(sunflower_yield AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(sunflower_yield AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(sunflower_yield AS VARCHAR) END
UNION ALL
SELECT 'soyabean_area' AS "column", CASE WHEN CAST(soyabean_area AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(soyabean_area AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(soyabean_area AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(soyabean_area AS VARCHAR) END
UNION ALL
SELECT 'soyabean_production' AS "column", CASE WHEN CAST(soyabean_production AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(soyabean_production AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(soyabean_production AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(soyabean_production AS VARCHAR) END
UNION ALL
SELECT 'soyabean_yield' AS "column", CASE WHEN CAST(soyabean_yield AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(soyabean_yield AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(soyabean_yield AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(soyabean_yield AS VARCHAR) END
UNION ALL
SELECT 'oilseeds_area' AS "column", CASE WHEN CAST(oilseeds_area AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(oilseeds_area AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(oilseeds_area AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(oilseeds_area AS VARCHAR) END
UNION ALL
SELECT 'oilseeds_production' AS "column", CASE WHEN CAST(oilseeds_production AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(oilseeds_production AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(oilseeds_production AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(oilseeds_production AS VARCHAR) END
UNION ALL
SELECT 'oilseeds_yield' AS "column", CASE WHEN CAST(oilseeds_yield AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(oilseeds_yield AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(oilseeds_yield AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(oilseeds_yield AS VARCHAR) END
UNION ALL
SELECT 'sugarcane_area' AS "column", CASE WHEN CAST(sugarcane_area AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(sugarcane_area AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(sugarcane_area AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(sugarcane_area AS VARCHAR) END
UNION ALL
SELECT 'sugarcane_production' AS "column", CASE WHEN CAST(sugarcane_production AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(sugarcane_production AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(sugarcane_production AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(sugarcane_production AS VARCHAR) END
UNION ALL
SELECT 'sugarcane_yield' AS "column", CASE WHEN CAST(sugarcane_yield AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(sugarcane_yield AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(sugarcane_yield AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(sugarcane_yield AS VARCHAR) END
UNION ALL
SELECT 'cotton_area' AS "column", CASE WHEN CAST(cotton_area AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(cotton_area AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(cotton_area AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(cotton_area AS VARCHAR) END
UNION ALL
SELECT 'cotton_production' AS "column", CASE WHEN CAST(cotton_production AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(cotton_production AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(cotton_production AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(cotton_production AS VARCHAR) END
UNION ALL
SELECT 'cotton_yield' AS "column", CASE WHEN CAST(cotton_yield AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(cotton_yield AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(cotton_yield AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(cotton_yield AS VARCHAR) END
UNION ALL
SELECT 'other_area' AS "column", CASE WHEN CAST(other_area AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(other_area AS VARCHAR) END AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CASE WHEN CAST(other_area AS VARCHAR) = 'nan' THEN 'NaN' ELSE CAST(other_area AS VARCHAR) END
UNION ALL
SELECT 'source_file' AS "column", CAST(source_file AS VARCHAR) AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CAST(source_file AS VARCHAR)
UNION ALL
SELECT 'line_no' AS "column", CAST(line_no AS VARCHAR) AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY CAST(line_no AS VARCHAR)
UNION ALL
SELECT 'loaded_at' AS "column", strftime(timezone('UTC', loaded_at), '%Y-%m-%d %H:%M:%S') AS value, COUNT(*) AS rows FROM district_crop_raw GROUP BY strftime(timezone('UTC', loaded_at), '%Y-%m-%d %H:%M:%S')
