-- Numeric panel columns holding at least one negative value.
WITH per_column AS (
    SELECT 'dist_code' AS "column", COUNT(*) FILTER (WHERE dist_code < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'year' AS "column", COUNT(*) FILTER (WHERE year < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'rice_area' AS "column", COUNT(*) FILTER (WHERE rice_area < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'rice_production' AS "column", COUNT(*) FILTER (WHERE rice_production < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'rice_yield' AS "column", COUNT(*) FILTER (WHERE rice_yield < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'wheat_area' AS "column", COUNT(*) FILTER (WHERE wheat_area < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'wheat_production' AS "column", COUNT(*) FILTER (WHERE wheat_production < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'wheat_yield' AS "column", COUNT(*) FILTER (WHERE wheat_yield < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'kharif_sorghum_area' AS "column", COUNT(*) FILTER (WHERE kharif_sorghum_area < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'kharif_sorghum_production' AS "column", COUNT(*) FILTER (WHERE kharif_sorghum_production < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'kharif_sorghum_yield' AS "column", COUNT(*) FILTER (WHERE kharif_sorghum_yield < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'rabi_sorghum_area' AS "column", COUNT(*) FILTER (WHERE rabi_sorghum_area < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'rabi_sorghum_production' AS "column", COUNT(*) FILTER (WHERE rabi_sorghum_production < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'rabi_sorghum_yield' AS "column", COUNT(*) FILTER (WHERE rabi_sorghum_yield < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'sorghum_area' AS "column", COUNT(*) FILTER (WHERE sorghum_area < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'sorghum_production' AS "column", COUNT(*) FILTER (WHERE sorghum_production < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'sorghum_yield' AS "column", COUNT(*) FILTER (WHERE sorghum_yield < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'pearl_millet_area' AS "column", COUNT(*) FILTER (WHERE pearl_millet_area < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'pearl_millet_production' AS "column", COUNT(*) FILTER (WHERE pearl_millet_production < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'pearl_millet_yield' AS "column", COUNT(*) FILTER (WHERE pearl_millet_yield < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'maize_area' AS "column", COUNT(*) FILTER (WHERE maize_area < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'maize_production' AS "column", COUNT(*) FILTER (WHERE maize_production < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'maize_yield' AS "column", COUNT(*) FILTER (WHERE maize_yield < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'finger_millet_area' AS "column", COUNT(*) FILTER (WHERE finger_millet_area < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'finger_millet_production' AS "column", COUNT(*) FILTER (WHERE finger_millet_production < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'finger_millet_yield' AS "column", COUNT(*) FILTER (WHERE finger_millet_yield < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'groundnut_area' AS "column", COUNT(*) FILTER (WHERE groundnut_area < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'groundnut_production' AS "column", COUNT(*) FILTER (WHERE groundnut_production < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'groundnut_yield' AS "column", COUNT(*) FILTER (WHERE groundnut_yield < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'sunflower_area' AS "column", COUNT(*) FILTER (WHERE sunflower_area < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'sunflower_production' AS "column", COUNT(*) FILTER (WHERE sunflower_production < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'sunflower_yield' AS "column", COUNT(*) FILTER (WHERE sunflower_yield < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'soyabean_area' AS "column", COUNT(*) FILTER (WHERE soyabean_area < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'soyabean_production' AS "column", COUNT(*) FILTER (WHERE soyabean_production < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'soyabean_yield' AS "column", COUNT(*) FILTER (WHERE soyabean_yield < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'oilseeds_area' AS "column", COUNT(*) FILTER (WHERE oilseeds_area < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'oilseeds_production' AS "column", COUNT(*) FILTER (WHERE oilseeds_production < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'oilseeds_yield' AS "column", COUNT(*) FILTER (WHERE oilseeds_yield < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'sugarcane_area' AS "column", COUNT(*) FILTER (WHERE sugarcane_area < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'sugarcane_production' AS "column", COUNT(*) FILTER (WHERE sugarcane_production < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'sugarcane_yield' AS "column", COUNT(*) FILTER (WHERE sugarcane_yield < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'cotton_area' AS "column", COUNT(*) FILTER (WHERE cotton_area < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'cotton_production' AS "column", COUNT(*) FILTER (WHERE cotton_production < 0) AS negatives FROM district_crop_raw
    UNION ALL SELECT 'cotton_yield' AS "column", COUNT(*) FILTER (WHERE cotton_yield < 0) AS negatives FROM district_crop_raw
)
SELECT "column" FROM per_column WHERE negatives > 0
