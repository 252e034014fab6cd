-- Distinct rows of the 46-column projection with a negative numeric value.
SELECT COUNT(*) AS negative_rows
FROM (
    SELECT DISTINCT dist_code, year, state_name, dist_name, rice_area, rice_production, rice_yield, wheat_area, wheat_production, wheat_yield, kharif_sorghum_area, kharif_sorghum_production, kharif_sorghum_yield, rabi_sorghum_area, rabi_sorghum_production, rabi_sorghum_yield, sorghum_area, sorghum_production, sorghum_yield, pearl_millet_area, pearl_millet_production, pearl_millet_yield, maize_area, maize_production, maize_yield, finger_millet_area, finger_millet_production, finger_millet_yield, groundnut_area, groundnut_production, groundnut_yield, sunflower_area, sunflower_production, sunflower_yield, soyabean_area, soyabean_production, soyabean_yield, oilseeds_area, oilseeds_production, oilseeds_yield, sugarcane_area, sugarcane_production, sugarcane_yield, cotton_area, cotton_production, cotton_yield
    FROM district_crop_raw
    WHERE dist_code < 0 OR year < 0 OR (rice_area < 0 AND NOT CAST(rice_area AS VARCHAR) = 'nan') OR (rice_production < 0 AND NOT CAST(rice_production AS VARCHAR) = 'nan') OR (rice_yield < 0 AND NOT CAST(rice_yield AS VARCHAR) = 'nan') OR (wheat_area < 0 AND NOT CAST(wheat_area AS VARCHAR) = 'nan') OR (wheat_production < 0 AND NOT CAST(wheat_production AS VARCHAR) = 'nan') OR (wheat_yield < 0 AND NOT CAST(wheat_yield AS VARCHAR) = 'nan') OR (kharif_sorghum_area < 0 AND NOT CAST(kharif_sorghum_area AS VARCHAR) = 'nan') OR (kharif_sorghum_production < 0 AND NOT CAST(kharif_sorghum_production AS VARCHAR) = 'nan') OR (kharif_sorghum_yield < 0 AND NOT CAST(kharif_sorghum_yield AS VARCHAR) = 'nan') OR (rabi_sorghum_area < 0 AND NOT CAST(rabi_sorghum_area AS VARCHAR) = 'nan') OR (rabi_sorghum_production < 0 AND NOT CAST(rabi_sorghum_production AS VARCHAR) = 'nan') OR (rabi_sorghum_yield < 0 AND NOT CAST(rabi_sorghum_yield AS VARCHAR) = 'nan') OR (sorghum_area < 0 AND NOT CAST(sorghum_area AS VARCHAR) = 'nan') OR (sorghum_production < 0 AND NOT CAST(sorghum_production AS VARCHAR) = 'nan') OR (sorghum_yield < 0 AND NOT CAST(sorghum_yield AS VARCHAR) = 'nan') OR (pearl_millet_area < 0 AND NOT CAST(pearl_millet_area AS VARCHAR) = 'nan') OR (pearl_millet_production < 0 AND NOT CAST(pearl_millet_production AS VARCHAR) = 'nan') OR (pearl_millet_yield < 0 AND NOT CAST(pearl_millet_yield AS VARCHAR) = 'nan') OR (maize_area < 0 AND NOT CAST(maize_area AS VARCHAR) = 'nan') OR (maize_production < 0 AND NOT CAST(maize_production AS VARCHAR) = 'nan') OR (maize_yield < 0 AND NOT CAST(maize_yield AS VARCHAR) = 'nan') OR (finger_millet_area < 0 AND NOT CAST(finger_millet_area AS VARCHAR) = 'nan') OR (finger_millet_production < 0 AND NOT CAST(finger_millet_production AS VARCHAR) = 'nan') OR (finger_millet_yield < 0 AND NOT CAST(finger_millet_yield AS VARCHAR) = 'nan') OR (groundnut_area < 0 AND NOT CAST(groundnut_area AS VARCHAR) = 'nan') OR (groundnut_production < 0 AND NOT CAST(groundnut_production AS VARCHAR) = 'nan') OR (groundnut_yield < 0 AND NOT CAST(groundnut_yield AS VARCHAR) = 'nan') OR (sunflower_area < 0 AND NOT CAST(sunflower_area AS VARCHAR) = 'nan') OR (sunflower_production < 0 AND NOT CAST(sunflower_production AS VARCHAR) = 'nan') OR (sunflower_yield < 0 AND NOT CAST(sunflower_yield AS VARCHAR) = 'nan') OR (soyabean_area < 0 AND NOT CAST(soyabean_area AS VARCHAR) = 'nan') OR (soyabean_production < 0 AND NOT CAST(soyabean_production AS VARCHAR) = 'nan') OR (soyabean_yield < 0 AND NOT CAST(soyabean_yield AS VARCHAR) = 'nan') OR (oilseeds_area < 0 AND NOT CAST(oilseeds_area AS VARCHAR) = 'nan') OR (oilseeds_production < 0 AND NOT CAST(oilseeds_production AS VARCHAR) = 'nan') OR (oilseeds_yield < 0 AND NOT CAST(oilseeds_yield AS VARCHAR) = 'nan') OR (sugarcane_area < 0 AND NOT CAST(sugarcane_area AS VARCHAR) = 'nan') OR (sugarcane_production < 0 AND NOT CAST(sugarcane_production AS VARCHAR) = 'nan') OR (sugarcane_yield < 0 AND NOT CAST(sugarcane_yield AS VARCHAR) = 'nan') OR (cotton_area < 0 AND NOT CAST(cotton_area AS VARCHAR) = 'nan') OR (cotton_production < 0 AND NOT CAST(cotton_production AS VARCHAR) = 'nan') OR (cotton_yield < 0 AND NOT CAST(cotton_yield AS VARCHAR) = 'nan')
)
