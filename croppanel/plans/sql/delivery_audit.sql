-- Per file: lines, clean lines, and district-years new or already delivered earlier.
WITH files AS (
    SELECT
        source_file,
        MIN(loaded_at) AS loaded_at,
        COUNT(*) AS lines,
        COUNT(*) FILTER (WHERE COALESCE(dist_code >= 0 AND year >= 0 AND (rice_area >= 0 AND NOT CAST(rice_area AS VARCHAR) = 'nan') AND (rice_production >= 0 AND NOT CAST(rice_production AS VARCHAR) = 'nan') AND (rice_yield >= 0 AND NOT CAST(rice_yield AS VARCHAR) = 'nan') AND (wheat_area >= 0 AND NOT CAST(wheat_area AS VARCHAR) = 'nan') AND (wheat_production >= 0 AND NOT CAST(wheat_production AS VARCHAR) = 'nan') AND (wheat_yield >= 0 AND NOT CAST(wheat_yield AS VARCHAR) = 'nan') AND (kharif_sorghum_area >= 0 AND NOT CAST(kharif_sorghum_area AS VARCHAR) = 'nan') AND (kharif_sorghum_production >= 0 AND NOT CAST(kharif_sorghum_production AS VARCHAR) = 'nan') AND (kharif_sorghum_yield >= 0 AND NOT CAST(kharif_sorghum_yield AS VARCHAR) = 'nan') AND (rabi_sorghum_area >= 0 AND NOT CAST(rabi_sorghum_area AS VARCHAR) = 'nan') AND (rabi_sorghum_production >= 0 AND NOT CAST(rabi_sorghum_production AS VARCHAR) = 'nan') AND (rabi_sorghum_yield >= 0 AND NOT CAST(rabi_sorghum_yield AS VARCHAR) = 'nan') AND (sorghum_area >= 0 AND NOT CAST(sorghum_area AS VARCHAR) = 'nan') AND (sorghum_production >= 0 AND NOT CAST(sorghum_production AS VARCHAR) = 'nan') AND (sorghum_yield >= 0 AND NOT CAST(sorghum_yield AS VARCHAR) = 'nan') AND (pearl_millet_area >= 0 AND NOT CAST(pearl_millet_area AS VARCHAR) = 'nan') AND (pearl_millet_production >= 0 AND NOT CAST(pearl_millet_production AS VARCHAR) = 'nan') AND (pearl_millet_yield >= 0 AND NOT CAST(pearl_millet_yield AS VARCHAR) = 'nan') AND (maize_area >= 0 AND NOT CAST(maize_area AS VARCHAR) = 'nan') AND (maize_production >= 0 AND NOT CAST(maize_production AS VARCHAR) = 'nan') AND (maize_yield >= 0 AND NOT CAST(maize_yield AS VARCHAR) = 'nan') AND (finger_millet_area >= 0 AND NOT CAST(finger_millet_area AS VARCHAR) = 'nan') AND (finger_millet_production >= 0 AND NOT CAST(finger_millet_production AS VARCHAR) = 'nan') AND (finger_millet_yield >= 0 AND NOT CAST(finger_millet_yield AS VARCHAR) = 'nan') AND (groundnut_area >= 0 AND NOT CAST(groundnut_area AS VARCHAR) = 'nan') AND (groundnut_production >= 0 AND NOT CAST(groundnut_production AS VARCHAR) = 'nan') AND (groundnut_yield >= 0 AND NOT CAST(groundnut_yield AS VARCHAR) = 'nan') AND (sunflower_area >= 0 AND NOT CAST(sunflower_area AS VARCHAR) = 'nan') AND (sunflower_production >= 0 AND NOT CAST(sunflower_production AS VARCHAR) = 'nan') AND (sunflower_yield >= 0 AND NOT CAST(sunflower_yield AS VARCHAR) = 'nan') AND (soyabean_area >= 0 AND NOT CAST(soyabean_area AS VARCHAR) = 'nan') AND (soyabean_production >= 0 AND NOT CAST(soyabean_production AS VARCHAR) = 'nan') AND (soyabean_yield >= 0 AND NOT CAST(soyabean_yield AS VARCHAR) = 'nan') AND (oilseeds_area >= 0 AND NOT CAST(oilseeds_area AS VARCHAR) = 'nan') AND (oilseeds_production >= 0 AND NOT CAST(oilseeds_production AS VARCHAR) = 'nan') AND (oilseeds_yield >= 0 AND NOT CAST(oilseeds_yield AS VARCHAR) = 'nan') AND (sugarcane_area >= 0 AND NOT CAST(sugarcane_area AS VARCHAR) = 'nan') AND (sugarcane_production >= 0 AND NOT CAST(sugarcane_production AS VARCHAR) = 'nan') AND (sugarcane_yield >= 0 AND NOT CAST(sugarcane_yield AS VARCHAR) = 'nan') AND (cotton_area >= 0 AND NOT CAST(cotton_area AS VARCHAR) = 'nan') AND (cotton_production >= 0 AND NOT CAST(cotton_production AS VARCHAR) = 'nan') AND (cotton_yield >= 0 AND NOT CAST(cotton_yield AS VARCHAR) = 'nan'), FALSE)) AS clean_lines
    FROM district_crop_raw
    GROUP BY source_file
),
keys AS (
    SELECT DISTINCT dist_code, year, loaded_at, source_file FROM district_crop_raw
),
ranked AS (
    SELECT source_file,
           ROW_NUMBER() OVER (PARTITION BY dist_code, year ORDER BY loaded_at, source_file) = 1 AS first
    FROM keys
)
SELECT
    f.source_file,
    f.loaded_at,
    f.lines,
    f.clean_lines,
    COUNT(*) FILTER (WHERE r.first) AS new_keys,
    COUNT(*) FILTER (WHERE NOT r.first) AS repeat_keys
FROM files f JOIN ranked r USING (source_file)
GROUP BY f.source_file, f.loaded_at, f.lines, f.clean_lines
