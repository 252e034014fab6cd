-- One row per row and crop measure, nulls kept.
SELECT dist_code, year, state_name, dist_name, 'rice_area' AS variable, rice_area AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'rice_production' AS variable, rice_production AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'rice_yield' AS variable, rice_yield AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'wheat_area' AS variable, wheat_area AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'wheat_production' AS variable, wheat_production AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'wheat_yield' AS variable, wheat_yield AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'kharif_sorghum_area' AS variable, kharif_sorghum_area AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'kharif_sorghum_production' AS variable, kharif_sorghum_production AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'kharif_sorghum_yield' AS variable, kharif_sorghum_yield AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'rabi_sorghum_area' AS variable, rabi_sorghum_area AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'rabi_sorghum_production' AS variable, rabi_sorghum_production AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'rabi_sorghum_yield' AS variable, rabi_sorghum_yield AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'sorghum_area' AS variable, sorghum_area AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'sorghum_production' AS variable, sorghum_production AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'sorghum_yield' AS variable, sorghum_yield AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'pearl_millet_area' AS variable, pearl_millet_area AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'pearl_millet_production' AS variable, pearl_millet_production AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'pearl_millet_yield' AS variable, pearl_millet_yield AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'maize_area' AS variable, maize_area AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'maize_production' AS variable, maize_production AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'maize_yield' AS variable, maize_yield AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'finger_millet_area' AS variable, finger_millet_area AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'finger_millet_production' AS variable, finger_millet_production AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'finger_millet_yield' AS variable, finger_millet_yield AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'groundnut_area' AS variable, groundnut_area AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'groundnut_production' AS variable, groundnut_production AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'groundnut_yield' AS variable, groundnut_yield AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'sunflower_area' AS variable, sunflower_area AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'sunflower_production' AS variable, sunflower_production AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'sunflower_yield' AS variable, sunflower_yield AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'soyabean_area' AS variable, soyabean_area AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'soyabean_production' AS variable, soyabean_production AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'soyabean_yield' AS variable, soyabean_yield AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'oilseeds_area' AS variable, oilseeds_area AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'oilseeds_production' AS variable, oilseeds_production AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'oilseeds_yield' AS variable, oilseeds_yield AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'sugarcane_area' AS variable, sugarcane_area AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'sugarcane_production' AS variable, sugarcane_production AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'sugarcane_yield' AS variable, sugarcane_yield AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'cotton_area' AS variable, cotton_area AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'cotton_production' AS variable, cotton_production AS value FROM district_crop_stats
UNION ALL
SELECT dist_code, year, state_name, dist_name, 'cotton_yield' AS variable, cotton_yield AS value FROM district_crop_stats
