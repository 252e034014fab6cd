-- Null (or NaN) cells per raw column, plus a total row with a null name.
WITH per_column AS (
    SELECT 'dist_code' AS "column", COUNT(*) FILTER (WHERE dist_code IS NULL) AS missing FROM district_crop_raw
    UNION ALL SELECT 'year' AS "column", COUNT(*) FILTER (WHERE year IS NULL) AS missing FROM district_crop_raw
    UNION ALL SELECT 'state_code' AS "column", COUNT(*) FILTER (WHERE state_code IS NULL) AS missing FROM district_crop_raw
    UNION ALL SELECT 'state_name' AS "column", COUNT(*) FILTER (WHERE state_name IS NULL) AS missing FROM district_crop_raw
    UNION ALL SELECT 'dist_name' AS "column", COUNT(*) FILTER (WHERE dist_name IS NULL) AS missing FROM district_crop_raw
    UNION ALL SELECT 'rice_area' AS "column", COUNT(*) FILTER (WHERE rice_area IS NULL OR CAST(rice_area AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'rice_production' AS "column", COUNT(*) FILTER (WHERE rice_production IS NULL OR CAST(rice_production AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'rice_yield' AS "column", COUNT(*) FILTER (WHERE rice_yield IS NULL OR CAST(rice_yield AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'wheat_area' AS "column", COUNT(*) FILTER (WHERE wheat_area IS NULL OR CAST(wheat_area AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'wheat_production' AS "column", COUNT(*) FILTER (WHERE wheat_production IS NULL OR CAST(wheat_production AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'wheat_yield' AS "column", COUNT(*) FILTER (WHERE wheat_yield IS NULL OR CAST(wheat_yield AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'kharif_sorghum_area' AS "column", COUNT(*) FILTER (WHERE kharif_sorghum_area IS NULL OR CAST(kharif_sorghum_area AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'kharif_sorghum_production' AS "column", COUNT(*) FILTER (WHERE kharif_sorghum_production IS NULL OR CAST(kharif_sorghum_production AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'kharif_sorghum_yield' AS "column", COUNT(*) FILTER (WHERE kharif_sorghum_yield IS NULL OR CAST(kharif_sorghum_yield AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'rabi_sorghum_area' AS "column", COUNT(*) FILTER (WHERE rabi_sorghum_area IS NULL OR CAST(rabi_sorghum_area AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'rabi_sorghum_production' AS "column", COUNT(*) FILTER (WHERE rabi_sorghum_production IS NULL OR CAST(rabi_sorghum_production AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'rabi_sorghum_yield' AS "column", COUNT(*) FILTER (WHERE rabi_sorghum_yield IS NULL OR CAST(rabi_sorghum_yield AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'sorghum_area' AS "column", COUNT(*) FILTER (WHERE sorghum_area IS NULL OR CAST(sorghum_area AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'sorghum_production' AS "column", COUNT(*) FILTER (WHERE sorghum_production IS NULL OR CAST(sorghum_production AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'sorghum_yield' AS "column", COUNT(*) FILTER (WHERE sorghum_yield IS NULL OR CAST(sorghum_yield AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'pearl_millet_area' AS "column", COUNT(*) FILTER (WHERE pearl_millet_area IS NULL OR CAST(pearl_millet_area AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'pearl_millet_production' AS "column", COUNT(*) FILTER (WHERE pearl_millet_production IS NULL OR CAST(pearl_millet_production AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'pearl_millet_yield' AS "column", COUNT(*) FILTER (WHERE pearl_millet_yield IS NULL OR CAST(pearl_millet_yield AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'maize_area' AS "column", COUNT(*) FILTER (WHERE maize_area IS NULL OR CAST(maize_area AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'maize_production' AS "column", COUNT(*) FILTER (WHERE maize_production IS NULL OR CAST(maize_production AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'maize_yield' AS "column", COUNT(*) FILTER (WHERE maize_yield IS NULL OR CAST(maize_yield AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'finger_millet_area' AS "column", COUNT(*) FILTER (WHERE finger_millet_area IS NULL OR CAST(finger_millet_area AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'finger_millet_production' AS "column", COUNT(*) FILTER (WHERE finger_millet_production IS NULL OR CAST(finger_millet_production AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'finger_millet_yield' AS "column", COUNT(*) FILTER (WHERE finger_millet_yield IS NULL OR CAST(finger_millet_yield AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'groundnut_area' AS "column", COUNT(*) FILTER (WHERE groundnut_area IS NULL OR CAST(groundnut_area AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'groundnut_production' AS "column", COUNT(*) FILTER (WHERE groundnut_production IS NULL OR CAST(groundnut_production AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'groundnut_yield' AS "column", COUNT(*) FILTER (WHERE groundnut_yield IS NULL OR CAST(groundnut_yield AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'sunflower_area' AS "column", COUNT(*) FILTER (WHERE sunflower_area IS NULL OR CAST(sunflower_area AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'sunflower_production' AS "column", COUNT(*) FILTER (WHERE sunflower_production IS NULL OR CAST(sunflower_production AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'sunflower_yield' AS "column", COUNT(*) FILTER (WHERE sunflower_yield IS NULL OR CAST(sunflower_yield AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'soyabean_area' AS "column", COUNT(*) FILTER (WHERE soyabean_area IS NULL OR CAST(soyabean_area AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'soyabean_production' AS "column", COUNT(*) FILTER (WHERE soyabean_production IS NULL OR CAST(soyabean_production AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'soyabean_yield' AS "column", COUNT(*) FILTER (WHERE soyabean_yield IS NULL OR CAST(soyabean_yield AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'oilseeds_area' AS "column", COUNT(*) FILTER (WHERE oilseeds_area IS NULL OR CAST(oilseeds_area AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'oilseeds_production' AS "column", COUNT(*) FILTER (WHERE oilseeds_production IS NULL OR CAST(oilseeds_production AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'oilseeds_yield' AS "column", COUNT(*) FILTER (WHERE oilseeds_yield IS NULL OR CAST(oilseeds_yield AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'sugarcane_area' AS "column", COUNT(*) FILTER (WHERE sugarcane_area IS NULL OR CAST(sugarcane_area AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'sugarcane_production' AS "column", COUNT(*) FILTER (WHERE sugarcane_production IS NULL OR CAST(sugarcane_production AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'sugarcane_yield' AS "column", COUNT(*) FILTER (WHERE sugarcane_yield IS NULL OR CAST(sugarcane_yield AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'cotton_area' AS "column", COUNT(*) FILTER (WHERE cotton_area IS NULL OR CAST(cotton_area AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'cotton_production' AS "column", COUNT(*) FILTER (WHERE cotton_production IS NULL OR CAST(cotton_production AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'cotton_yield' AS "column", COUNT(*) FILTER (WHERE cotton_yield IS NULL OR CAST(cotton_yield AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'other_area' AS "column", COUNT(*) FILTER (WHERE other_area IS NULL OR CAST(other_area AS VARCHAR) = 'nan') AS missing FROM district_crop_raw
    UNION ALL SELECT 'source_file' AS "column", COUNT(*) FILTER (WHERE source_file IS NULL) AS missing FROM district_crop_raw
    UNION ALL SELECT 'line_no' AS "column", COUNT(*) FILTER (WHERE line_no IS NULL) AS missing FROM district_crop_raw
    UNION ALL SELECT 'loaded_at' AS "column", COUNT(*) FILTER (WHERE loaded_at IS NULL) AS missing FROM district_crop_raw
)
SELECT "column", missing FROM per_column
UNION ALL
SELECT NULL, CAST(SUM(missing) AS BIGINT) FROM per_column
