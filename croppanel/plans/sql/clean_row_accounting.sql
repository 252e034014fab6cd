-- Rows read, kept and dropped by cleaning, with the reasons for drops.
WITH flagged AS (
    SELECT
        COALESCE(dist_code >= 0 AND year >= 0 AND (rice_area >= 0 AND NOT CAST(rice_area AS VARCHAR) = 'nan') AND (rice_production >= 0 AND NOT CAST(rice_production AS VARCHAR) = 'nan') AND (rice_yield >= 0 AND NOT CAST(rice_yield AS VARCHAR) = 'nan') AND (wheat_area >= 0 AND NOT CAST(wheat_area AS VARCHAR) = 'nan') AND (wheat_production >= 0 AND NOT CAST(wheat_production AS VARCHAR) = 'nan') AND (wheat_yield >= 0 AND NOT CAST(wheat_yield AS VARCHAR) = 'nan') AND (kharif_sorghum_area >= 0 AND NOT CAST(kharif_sorghum_area AS VARCHAR) = 'nan') AND (kharif_sorghum_production >= 0 AND NOT CAST(kharif_sorghum_production AS VARCHAR) = 'nan') AND (kharif_sorghum_yield >= 0 AND NOT CAST(kharif_sorghum_yield AS VARCHAR) = 'nan') AND (rabi_sorghum_area >= 0 AND NOT CAST(rabi_sorghum_area AS VARCHAR) = 'nan') AND (rabi_sorghum_production >= 0 AND NOT CAST(rabi_sorghum_production AS VARCHAR) = 'nan') AND (rabi_sorghum_yield >= 0 AND NOT CAST(rabi_sorghum_yield AS VARCHAR) = 'nan') AND (sorghum_area >= 0 AND NOT CAST(sorghum_area AS VARCHAR) = 'nan') AND (sorghum_production >= 0 AND NOT CAST(sorghum_production AS VARCHAR) = 'nan') AND (sorghum_yield >= 0 AND NOT CAST(sorghum_yield AS VARCHAR) = 'nan') AND (pearl_millet_area >= 0 AND NOT CAST(pearl_millet_area AS VARCHAR) = 'nan') AND (pearl_millet_production >= 0 AND NOT CAST(pearl_millet_production AS VARCHAR) = 'nan') AND (pearl_millet_yield >= 0 AND NOT CAST(pearl_millet_yield AS VARCHAR) = 'nan') AND (maize_area >= 0 AND NOT CAST(maize_area AS VARCHAR) = 'nan') AND (maize_production >= 0 AND NOT CAST(maize_production AS VARCHAR) = 'nan') AND (maize_yield >= 0 AND NOT CAST(maize_yield AS VARCHAR) = 'nan') AND (finger_millet_area >= 0 AND NOT CAST(finger_millet_area AS VARCHAR) = 'nan') AND (finger_millet_production >= 0 AND NOT CAST(finger_millet_production AS VARCHAR) = 'nan') AND (finger_millet_yield >= 0 AND NOT CAST(finger_millet_yield AS VARCHAR) = 'nan') AND (groundnut_area >= 0 AND NOT CAST(groundnut_area AS VARCHAR) = 'nan') AND (groundnut_production >= 0 AND NOT CAST(groundnut_production AS VARCHAR) = 'nan') AND (groundnut_yield >= 0 AND NOT CAST(groundnut_yield AS VARCHAR) = 'nan') AND (sunflower_area >= 0 AND NOT CAST(sunflower_area AS VARCHAR) = 'nan') AND (sunflower_production >= 0 AND NOT CAST(sunflower_production AS VARCHAR) = 'nan') AND (sunflower_yield >= 0 AND NOT CAST(sunflower_yield AS VARCHAR) = 'nan') AND (soyabean_area >= 0 AND NOT CAST(soyabean_area AS VARCHAR) = 'nan') AND (soyabean_production >= 0 AND NOT CAST(soyabean_production AS VARCHAR) = 'nan') AND (soyabean_yield >= 0 AND NOT CAST(soyabean_yield AS VARCHAR) = 'nan') AND (oilseeds_area >= 0 AND NOT CAST(oilseeds_area AS VARCHAR) = 'nan') AND (oilseeds_production >= 0 AND NOT CAST(oilseeds_production AS VARCHAR) = 'nan') AND (oilseeds_yield >= 0 AND NOT CAST(oilseeds_yield AS VARCHAR) = 'nan') AND (sugarcane_area >= 0 AND NOT CAST(sugarcane_area AS VARCHAR) = 'nan') AND (sugarcane_production >= 0 AND NOT CAST(sugarcane_production AS VARCHAR) = 'nan') AND (sugarcane_yield >= 0 AND NOT CAST(sugarcane_yield AS VARCHAR) = 'nan') AND (cotton_area >= 0 AND NOT CAST(cotton_area AS VARCHAR) = 'nan') AND (cotton_production >= 0 AND NOT CAST(cotton_production AS VARCHAR) = 'nan') AND (cotton_yield >= 0 AND NOT CAST(cotton_yield AS VARCHAR) = 'nan'), FALSE) AS kept,
        COALESCE(dist_code < 0 OR year < 0 OR (rice_area < 0 AND NOT CAST(rice_area AS VARCHAR) = 'nan') OR (rice_production < 0 AND NOT CAST(rice_production AS VARCHAR) = 'nan') OR (rice_yield < 0 AND NOT CAST(rice_yield AS VARCHAR) = 'nan') OR (wheat_area < 0 AND NOT CAST(wheat_area AS VARCHAR) = 'nan') OR (wheat_production < 0 AND NOT CAST(wheat_production AS VARCHAR) = 'nan') OR (wheat_yield < 0 AND NOT CAST(wheat_yield AS VARCHAR) = 'nan') OR (kharif_sorghum_area < 0 AND NOT CAST(kharif_sorghum_area AS VARCHAR) = 'nan') OR (kharif_sorghum_production < 0 AND NOT CAST(kharif_sorghum_production AS VARCHAR) = 'nan') OR (kharif_sorghum_yield < 0 AND NOT CAST(kharif_sorghum_yield AS VARCHAR) = 'nan') OR (rabi_sorghum_area < 0 AND NOT CAST(rabi_sorghum_area AS VARCHAR) = 'nan') OR (rabi_sorghum_production < 0 AND NOT CAST(rabi_sorghum_production AS VARCHAR) = 'nan') OR (rabi_sorghum_yield < 0 AND NOT CAST(rabi_sorghum_yield AS VARCHAR) = 'nan') OR (sorghum_area < 0 AND NOT CAST(sorghum_area AS VARCHAR) = 'nan') OR (sorghum_production < 0 AND NOT CAST(sorghum_production AS VARCHAR) = 'nan') OR (sorghum_yield < 0 AND NOT CAST(sorghum_yield AS VARCHAR) = 'nan') OR (pearl_millet_area < 0 AND NOT CAST(pearl_millet_area AS VARCHAR) = 'nan') OR (pearl_millet_production < 0 AND NOT CAST(pearl_millet_production AS VARCHAR) = 'nan') OR (pearl_millet_yield < 0 AND NOT CAST(pearl_millet_yield AS VARCHAR) = 'nan') OR (maize_area < 0 AND NOT CAST(maize_area AS VARCHAR) = 'nan') OR (maize_production < 0 AND NOT CAST(maize_production AS VARCHAR) = 'nan') OR (maize_yield < 0 AND NOT CAST(maize_yield AS VARCHAR) = 'nan') OR (finger_millet_area < 0 AND NOT CAST(finger_millet_area AS VARCHAR) = 'nan') OR (finger_millet_production < 0 AND NOT CAST(finger_millet_production AS VARCHAR) = 'nan') OR (finger_millet_yield < 0 AND NOT CAST(finger_millet_yield AS VARCHAR) = 'nan') OR (groundnut_area < 0 AND NOT CAST(groundnut_area AS VARCHAR) = 'nan') OR (groundnut_production < 0 AND NOT CAST(groundnut_production AS VARCHAR) = 'nan') OR (groundnut_yield < 0 AND NOT CAST(groundnut_yield AS VARCHAR) = 'nan') OR (sunflower_area < 0 AND NOT CAST(sunflower_area AS VARCHAR) = 'nan') OR (sunflower_production < 0 AND NOT CAST(sunflower_production AS VARCHAR) = 'nan') OR (sunflower_yield < 0 AND NOT CAST(sunflower_yield AS VARCHAR) = 'nan') OR (soyabean_area < 0 AND NOT CAST(soyabean_area AS VARCHAR) = 'nan') OR (soyabean_production < 0 AND NOT CAST(soyabean_production AS VARCHAR) = 'nan') OR (soyabean_yield < 0 AND NOT CAST(soyabean_yield AS VARCHAR) = 'nan') OR (oilseeds_area < 0 AND NOT CAST(oilseeds_area AS VARCHAR) = 'nan') OR (oilseeds_production < 0 AND NOT CAST(oilseeds_production AS VARCHAR) = 'nan') OR (oilseeds_yield < 0 AND NOT CAST(oilseeds_yield AS VARCHAR) = 'nan') OR (sugarcane_area < 0 AND NOT CAST(sugarcane_area AS VARCHAR) = 'nan') OR (sugarcane_production < 0 AND NOT CAST(sugarcane_production AS VARCHAR) = 'nan') OR (sugarcane_yield < 0 AND NOT CAST(sugarcane_yield AS VARCHAR) = 'nan') OR (cotton_area < 0 AND NOT CAST(cotton_area AS VARCHAR) = 'nan') OR (cotton_production < 0 AND NOT CAST(cotton_production AS VARCHAR) = 'nan') OR (cotton_yield < 0 AND NOT CAST(cotton_yield AS VARCHAR) = 'nan'), FALSE) AS negative,
        (dist_code IS NULL OR year IS NULL OR rice_area IS NULL OR CAST(rice_area AS VARCHAR) = 'nan' OR rice_production IS NULL OR CAST(rice_production AS VARCHAR) = 'nan' OR rice_yield IS NULL OR CAST(rice_yield AS VARCHAR) = 'nan' OR wheat_area IS NULL OR CAST(wheat_area AS VARCHAR) = 'nan' OR wheat_production IS NULL OR CAST(wheat_production AS VARCHAR) = 'nan' OR wheat_yield IS NULL OR CAST(wheat_yield AS VARCHAR) = 'nan' OR kharif_sorghum_area IS NULL OR CAST(kharif_sorghum_area AS VARCHAR) = 'nan' OR kharif_sorghum_production IS NULL OR CAST(kharif_sorghum_production AS VARCHAR) = 'nan' OR kharif_sorghum_yield IS NULL OR CAST(kharif_sorghum_yield AS VARCHAR) = 'nan' OR rabi_sorghum_area IS NULL OR CAST(rabi_sorghum_area AS VARCHAR) = 'nan' OR rabi_sorghum_production IS NULL OR CAST(rabi_sorghum_production AS VARCHAR) = 'nan' OR rabi_sorghum_yield IS NULL OR CAST(rabi_sorghum_yield AS VARCHAR) = 'nan' OR sorghum_area IS NULL OR CAST(sorghum_area AS VARCHAR) = 'nan' OR sorghum_production IS NULL OR CAST(sorghum_production AS VARCHAR) = 'nan' OR sorghum_yield IS NULL OR CAST(sorghum_yield AS VARCHAR) = 'nan' OR pearl_millet_area IS NULL OR CAST(pearl_millet_area AS VARCHAR) = 'nan' OR pearl_millet_production IS NULL OR CAST(pearl_millet_production AS VARCHAR) = 'nan' OR pearl_millet_yield IS NULL OR CAST(pearl_millet_yield AS VARCHAR) = 'nan' OR maize_area IS NULL OR CAST(maize_area AS VARCHAR) = 'nan' OR maize_production IS NULL OR CAST(maize_production AS VARCHAR) = 'nan' OR maize_yield IS NULL OR CAST(maize_yield AS VARCHAR) = 'nan' OR finger_millet_area IS NULL OR CAST(finger_millet_area AS VARCHAR) = 'nan' OR finger_millet_production IS NULL OR CAST(finger_millet_production AS VARCHAR) = 'nan' OR finger_millet_yield IS NULL OR CAST(finger_millet_yield AS VARCHAR) = 'nan' OR groundnut_area IS NULL OR CAST(groundnut_area AS VARCHAR) = 'nan' OR groundnut_production IS NULL OR CAST(groundnut_production AS VARCHAR) = 'nan' OR groundnut_yield IS NULL OR CAST(groundnut_yield AS VARCHAR) = 'nan' OR sunflower_area IS NULL OR CAST(sunflower_area AS VARCHAR) = 'nan' OR sunflower_production IS NULL OR CAST(sunflower_production AS VARCHAR) = 'nan' OR sunflower_yield IS NULL OR CAST(sunflower_yield AS VARCHAR) = 'nan' OR soyabean_area IS NULL OR CAST(soyabean_area AS VARCHAR) = 'nan' OR soyabean_production IS NULL OR CAST(soyabean_production AS VARCHAR) = 'nan' OR soyabean_yield IS NULL OR CAST(soyabean_yield AS VARCHAR) = 'nan' OR oilseeds_area IS NULL OR CAST(oilseeds_area AS VARCHAR) = 'nan' OR oilseeds_production IS NULL OR CAST(oilseeds_production AS VARCHAR) = 'nan' OR oilseeds_yield IS NULL OR CAST(oilseeds_yield AS VARCHAR) = 'nan' OR sugarcane_area IS NULL OR CAST(sugarcane_area AS VARCHAR) = 'nan' OR sugarcane_production IS NULL OR CAST(sugarcane_production AS VARCHAR) = 'nan' OR sugarcane_yield IS NULL OR CAST(sugarcane_yield AS VARCHAR) = 'nan' OR cotton_area IS NULL OR CAST(cotton_area AS VARCHAR) = 'nan' OR cotton_production IS NULL OR CAST(cotton_production AS VARCHAR) = 'nan' OR cotton_yield IS NULL OR CAST(cotton_yield AS VARCHAR) = 'nan') AS missing
    FROM district_crop_raw
)
SELECT
    COUNT(*) AS input_rows,
    COUNT(*) FILTER (WHERE kept) AS kept_rows,
    COUNT(*) - COUNT(*) FILTER (WHERE kept) AS dropped_rows,
    COUNT(*) FILTER (WHERE NOT kept AND negative) AS dropped_negative,
    COUNT(*) FILTER (WHERE NOT kept AND missing) AS dropped_missing
FROM flagged
