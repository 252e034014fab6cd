-- Measures that changed between consecutive clean versions of each district-year.
WITH clean AS (
    SELECT DISTINCT
    CAST(dist_code AS BIGINT) AS dist_code,
    CAST(year AS INTEGER) AS year,
    state_name,
    dist_name,
    CAST(TRUNC(rice_area) AS BIGINT) AS rice_area,
    CAST(TRUNC(rice_production) AS BIGINT) AS rice_production,
    CAST(TRUNC(rice_yield) AS BIGINT) AS rice_yield,
    CAST(TRUNC(wheat_area) AS BIGINT) AS wheat_area,
    CAST(TRUNC(wheat_production) AS BIGINT) AS wheat_production,
    CAST(TRUNC(wheat_yield) AS BIGINT) AS wheat_yield,
    CAST(TRUNC(kharif_sorghum_area) AS BIGINT) AS kharif_sorghum_area,
    CAST(TRUNC(kharif_sorghum_production) AS BIGINT) AS kharif_sorghum_production,
    CAST(TRUNC(kharif_sorghum_yield) AS BIGINT) AS kharif_sorghum_yield,
    CAST(TRUNC(rabi_sorghum_area) AS BIGINT) AS rabi_sorghum_area,
    CAST(TRUNC(rabi_sorghum_production) AS BIGINT) AS rabi_sorghum_production,
    CAST(TRUNC(rabi_sorghum_yield) AS BIGINT) AS rabi_sorghum_yield,
    CAST(TRUNC(sorghum_area) AS BIGINT) AS sorghum_area,
    CAST(TRUNC(sorghum_production) AS BIGINT) AS sorghum_production,
    CAST(TRUNC(sorghum_yield) AS BIGINT) AS sorghum_yield,
    CAST(TRUNC(pearl_millet_area) AS BIGINT) AS pearl_millet_area,
    CAST(TRUNC(pearl_millet_production) AS BIGINT) AS pearl_millet_production,
    CAST(TRUNC(pearl_millet_yield) AS BIGINT) AS pearl_millet_yield,
    CAST(TRUNC(maize_area) AS BIGINT) AS maize_area,
    CAST(TRUNC(maize_production) AS BIGINT) AS maize_production,
    CAST(TRUNC(maize_yield) AS BIGINT) AS maize_yield,
    CAST(TRUNC(finger_millet_area) AS BIGINT) AS finger_millet_area,
    CAST(TRUNC(finger_millet_production) AS BIGINT) AS finger_millet_production,
    CAST(TRUNC(finger_millet_yield) AS BIGINT) AS finger_millet_yield,
    CAST(TRUNC(groundnut_area) AS BIGINT) AS groundnut_area,
    CAST(TRUNC(groundnut_production) AS BIGINT) AS groundnut_production,
    CAST(TRUNC(groundnut_yield) AS BIGINT) AS groundnut_yield,
    CAST(TRUNC(sunflower_area) AS BIGINT) AS sunflower_area,
    CAST(TRUNC(sunflower_production) AS BIGINT) AS sunflower_production,
    CAST(TRUNC(sunflower_yield) AS BIGINT) AS sunflower_yield,
    CAST(TRUNC(soyabean_area) AS BIGINT) AS soyabean_area,
    CAST(TRUNC(soyabean_production) AS BIGINT) AS soyabean_production,
    CAST(TRUNC(soyabean_yield) AS BIGINT) AS soyabean_yield,
    CAST(TRUNC(oilseeds_area) AS BIGINT) AS oilseeds_area,
    CAST(TRUNC(oilseeds_production) AS BIGINT) AS oilseeds_production,
    CAST(TRUNC(oilseeds_yield) AS BIGINT) AS oilseeds_yield,
    CAST(TRUNC(sugarcane_area) AS BIGINT) AS sugarcane_area,
    CAST(TRUNC(sugarcane_production) AS BIGINT) AS sugarcane_production,
    CAST(TRUNC(sugarcane_yield) AS BIGINT) AS sugarcane_yield,
    CAST(TRUNC(cotton_area) AS BIGINT) AS cotton_area,
    CAST(TRUNC(cotton_production) AS BIGINT) AS cotton_production,
    CAST(TRUNC(cotton_yield) AS BIGINT) AS cotton_yield,
        loaded_at, source_file, line_no
    FROM district_crop_raw
    WHERE dist_code >= 0
  AND year >= 0
  AND (rice_area >= 0 AND NOT CAST(rice_area AS VARCHAR) = 'nan')
  AND (rice_production >= 0 AND NOT CAST(rice_production AS VARCHAR) = 'nan')
  AND (rice_yield >= 0 AND NOT CAST(rice_yield AS VARCHAR) = 'nan')
  AND (wheat_area >= 0 AND NOT CAST(wheat_area AS VARCHAR) = 'nan')
  AND (wheat_production >= 0 AND NOT CAST(wheat_production AS VARCHAR) = 'nan')
  AND (wheat_yield >= 0 AND NOT CAST(wheat_yield AS VARCHAR) = 'nan')
  AND (kharif_sorghum_area >= 0 AND NOT CAST(kharif_sorghum_area AS VARCHAR) = 'nan')
  AND (kharif_sorghum_production >= 0 AND NOT CAST(kharif_sorghum_production AS VARCHAR) = 'nan')
  AND (kharif_sorghum_yield >= 0 AND NOT CAST(kharif_sorghum_yield AS VARCHAR) = 'nan')
  AND (rabi_sorghum_area >= 0 AND NOT CAST(rabi_sorghum_area AS VARCHAR) = 'nan')
  AND (rabi_sorghum_production >= 0 AND NOT CAST(rabi_sorghum_production AS VARCHAR) = 'nan')
  AND (rabi_sorghum_yield >= 0 AND NOT CAST(rabi_sorghum_yield AS VARCHAR) = 'nan')
  AND (sorghum_area >= 0 AND NOT CAST(sorghum_area AS VARCHAR) = 'nan')
  AND (sorghum_production >= 0 AND NOT CAST(sorghum_production AS VARCHAR) = 'nan')
  AND (sorghum_yield >= 0 AND NOT CAST(sorghum_yield AS VARCHAR) = 'nan')
  AND (pearl_millet_area >= 0 AND NOT CAST(pearl_millet_area AS VARCHAR) = 'nan')
  AND (pearl_millet_production >= 0 AND NOT CAST(pearl_millet_production AS VARCHAR) = 'nan')
  AND (pearl_millet_yield >= 0 AND NOT CAST(pearl_millet_yield AS VARCHAR) = 'nan')
  AND (maize_area >= 0 AND NOT CAST(maize_area AS VARCHAR) = 'nan')
  AND (maize_production >= 0 AND NOT CAST(maize_production AS VARCHAR) = 'nan')
  AND (maize_yield >= 0 AND NOT CAST(maize_yield AS VARCHAR) = 'nan')
  AND (finger_millet_area >= 0 AND NOT CAST(finger_millet_area AS VARCHAR) = 'nan')
  AND (finger_millet_production >= 0 AND NOT CAST(finger_millet_production AS VARCHAR) = 'nan')
  AND (finger_millet_yield >= 0 AND NOT CAST(finger_millet_yield AS VARCHAR) = 'nan')
  AND (groundnut_area >= 0 AND NOT CAST(groundnut_area AS VARCHAR) = 'nan')
  AND (groundnut_production >= 0 AND NOT CAST(groundnut_production AS VARCHAR) = 'nan')
  AND (groundnut_yield >= 0 AND NOT CAST(groundnut_yield AS VARCHAR) = 'nan')
  AND (sunflower_area >= 0 AND NOT CAST(sunflower_area AS VARCHAR) = 'nan')
  AND (sunflower_production >= 0 AND NOT CAST(sunflower_production AS VARCHAR) = 'nan')
  AND (sunflower_yield >= 0 AND NOT CAST(sunflower_yield AS VARCHAR) = 'nan')
  AND (soyabean_area >= 0 AND NOT CAST(soyabean_area AS VARCHAR) = 'nan')
  AND (soyabean_production >= 0 AND NOT CAST(soyabean_production AS VARCHAR) = 'nan')
  AND (soyabean_yield >= 0 AND NOT CAST(soyabean_yield AS VARCHAR) = 'nan')
  AND (oilseeds_area >= 0 AND NOT CAST(oilseeds_area AS VARCHAR) = 'nan')
  AND (oilseeds_production >= 0 AND NOT CAST(oilseeds_production AS VARCHAR) = 'nan')
  AND (oilseeds_yield >= 0 AND NOT CAST(oilseeds_yield AS VARCHAR) = 'nan')
  AND (sugarcane_area >= 0 AND NOT CAST(sugarcane_area AS VARCHAR) = 'nan')
  AND (sugarcane_production >= 0 AND NOT CAST(sugarcane_production AS VARCHAR) = 'nan')
  AND (sugarcane_yield >= 0 AND NOT CAST(sugarcane_yield AS VARCHAR) = 'nan')
  AND (cotton_area >= 0 AND NOT CAST(cotton_area AS VARCHAR) = 'nan')
  AND (cotton_production >= 0 AND NOT CAST(cotton_production AS VARCHAR) = 'nan')
  AND (cotton_yield >= 0 AND NOT CAST(cotton_yield AS VARCHAR) = 'nan')
),
ordered AS (
    SELECT
        *,
        ROW_NUMBER() OVER w AS rn,
        LAG(loaded_at) OVER w AS previous_loaded_at,
        LAG(source_file) OVER w AS previous_source_file,
        LAG(rice_area) OVER w AS prev_rice_area,
        LAG(rice_production) OVER w AS prev_rice_production,
        LAG(rice_yield) OVER w AS prev_rice_yield,
        LAG(wheat_area) OVER w AS prev_wheat_area,
        LAG(wheat_production) OVER w AS prev_wheat_production,
        LAG(wheat_yield) OVER w AS prev_wheat_yield,
        LAG(kharif_sorghum_area) OVER w AS prev_kharif_sorghum_area,
        LAG(kharif_sorghum_production) OVER w AS prev_kharif_sorghum_production,
        LAG(kharif_sorghum_yield) OVER w AS prev_kharif_sorghum_yield,
        LAG(rabi_sorghum_area) OVER w AS prev_rabi_sorghum_area,
        LAG(rabi_sorghum_production) OVER w AS prev_rabi_sorghum_production,
        LAG(rabi_sorghum_yield) OVER w AS prev_rabi_sorghum_yield,
        LAG(sorghum_area) OVER w AS prev_sorghum_area,
        LAG(sorghum_production) OVER w AS prev_sorghum_production,
        LAG(sorghum_yield) OVER w AS prev_sorghum_yield,
        LAG(pearl_millet_area) OVER w AS prev_pearl_millet_area,
        LAG(pearl_millet_production) OVER w AS prev_pearl_millet_production,
        LAG(pearl_millet_yield) OVER w AS prev_pearl_millet_yield,
        LAG(maize_area) OVER w AS prev_maize_area,
        LAG(maize_production) OVER w AS prev_maize_production,
        LAG(maize_yield) OVER w AS prev_maize_yield,
        LAG(finger_millet_area) OVER w AS prev_finger_millet_area,
        LAG(finger_millet_production) OVER w AS prev_finger_millet_production,
        LAG(finger_millet_yield) OVER w AS prev_finger_millet_yield,
        LAG(groundnut_area) OVER w AS prev_groundnut_area,
        LAG(groundnut_production) OVER w AS prev_groundnut_production,
        LAG(groundnut_yield) OVER w AS prev_groundnut_yield,
        LAG(sunflower_area) OVER w AS prev_sunflower_area,
        LAG(sunflower_production) OVER w AS prev_sunflower_production,
        LAG(sunflower_yield) OVER w AS prev_sunflower_yield,
        LAG(soyabean_area) OVER w AS prev_soyabean_area,
        LAG(soyabean_production) OVER w AS prev_soyabean_production,
        LAG(soyabean_yield) OVER w AS prev_soyabean_yield,
        LAG(oilseeds_area) OVER w AS prev_oilseeds_area,
        LAG(oilseeds_production) OVER w AS prev_oilseeds_production,
        LAG(oilseeds_yield) OVER w AS prev_oilseeds_yield,
        LAG(sugarcane_area) OVER w AS prev_sugarcane_area,
        LAG(sugarcane_production) OVER w AS prev_sugarcane_production,
        LAG(sugarcane_yield) OVER w AS prev_sugarcane_yield,
        LAG(cotton_area) OVER w AS prev_cotton_area,
        LAG(cotton_production) OVER w AS prev_cotton_production,
        LAG(cotton_yield) OVER w AS prev_cotton_yield
    FROM clean
    WINDOW w AS (PARTITION BY dist_code, year ORDER BY loaded_at, source_file, line_no, state_name ASC NULLS FIRST, dist_name ASC NULLS FIRST, rice_area ASC NULLS FIRST, rice_production ASC NULLS FIRST, rice_yield ASC NULLS FIRST, wheat_area ASC NULLS FIRST, wheat_production ASC NULLS FIRST, wheat_yield ASC NULLS FIRST, kharif_sorghum_area ASC NULLS FIRST, kharif_sorghum_production ASC NULLS FIRST, kharif_sorghum_yield ASC NULLS FIRST, rabi_sorghum_area ASC NULLS FIRST, rabi_sorghum_production ASC NULLS FIRST, rabi_sorghum_yield ASC NULLS FIRST, sorghum_area ASC NULLS FIRST, sorghum_production ASC NULLS FIRST, sorghum_yield ASC NULLS FIRST, pearl_millet_area ASC NULLS FIRST, pearl_millet_production ASC NULLS FIRST, pearl_millet_yield ASC NULLS FIRST, maize_area ASC NULLS FIRST, maize_production ASC NULLS FIRST, maize_yield ASC NULLS FIRST, finger_millet_area ASC NULLS FIRST, finger_millet_production ASC NULLS FIRST, finger_millet_yield ASC NULLS FIRST, groundnut_area ASC NULLS FIRST, groundnut_production ASC NULLS FIRST, groundnut_yield ASC NULLS FIRST, sunflower_area ASC NULLS FIRST, sunflower_production ASC NULLS FIRST, sunflower_yield ASC NULLS FIRST, soyabean_area ASC NULLS FIRST, soyabean_production ASC NULLS FIRST, soyabean_yield ASC NULLS FIRST, oilseeds_area ASC NULLS FIRST, oilseeds_production ASC NULLS FIRST, oilseeds_yield ASC NULLS FIRST, sugarcane_area ASC NULLS FIRST, sugarcane_production ASC NULLS FIRST, sugarcane_yield ASC NULLS FIRST, cotton_area ASC NULLS FIRST, cotton_production ASC NULLS FIRST, cotton_yield ASC NULLS FIRST)
)
SELECT dist_code, year, 'rice_area' AS measure, prev_rice_area AS previous_value, rice_area AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_rice_area IS DISTINCT FROM rice_area
UNION ALL
SELECT dist_code, year, 'rice_production' AS measure, prev_rice_production AS previous_value, rice_production AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_rice_production IS DISTINCT FROM rice_production
UNION ALL
SELECT dist_code, year, 'rice_yield' AS measure, prev_rice_yield AS previous_value, rice_yield AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_rice_yield IS DISTINCT FROM rice_yield
UNION ALL
SELECT dist_code, year, 'wheat_area' AS measure, prev_wheat_area AS previous_value, wheat_area AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_wheat_area IS DISTINCT FROM wheat_area
UNION ALL
SELECT dist_code, year, 'wheat_production' AS measure, prev_wheat_production AS previous_value, wheat_production AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_wheat_production IS DISTINCT FROM wheat_production
UNION ALL
SELECT dist_code, year, 'wheat_yield' AS measure, prev_wheat_yield AS previous_value, wheat_yield AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_wheat_yield IS DISTINCT FROM wheat_yield
UNION ALL
SELECT dist_code, year, 'kharif_sorghum_area' AS measure, prev_kharif_sorghum_area AS previous_value, kharif_sorghum_area AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_kharif_sorghum_area IS DISTINCT FROM kharif_sorghum_area
UNION ALL
SELECT dist_code, year, 'kharif_sorghum_production' AS measure, prev_kharif_sorghum_production AS previous_value, kharif_sorghum_production AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_kharif_sorghum_production IS DISTINCT FROM kharif_sorghum_production
UNION ALL
SELECT dist_code, year, 'kharif_sorghum_yield' AS measure, prev_kharif_sorghum_yield AS previous_value, kharif_sorghum_yield AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_kharif_sorghum_yield IS DISTINCT FROM kharif_sorghum_yield
UNION ALL
SELECT dist_code, year, 'rabi_sorghum_area' AS measure, prev_rabi_sorghum_area AS previous_value, rabi_sorghum_area AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_rabi_sorghum_area IS DISTINCT FROM rabi_sorghum_area
UNION ALL
SELECT dist_code, year, 'rabi_sorghum_production' AS measure, prev_rabi_sorghum_production AS previous_value, rabi_sorghum_production AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_rabi_sorghum_production IS DISTINCT FROM rabi_sorghum_production
UNION ALL
SELECT dist_code, year, 'rabi_sorghum_yield' AS measure, prev_rabi_sorghum_yield AS previous_value, rabi_sorghum_yield AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_rabi_sorghum_yield IS DISTINCT FROM rabi_sorghum_yield
UNION ALL
SELECT dist_code, year, 'sorghum_area' AS measure, prev_sorghum_area AS previous_value, sorghum_area AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_sorghum_area IS DISTINCT FROM sorghum_area
UNION ALL
SELECT dist_code, year, 'sorghum_production' AS measure, prev_sorghum_production AS previous_value, sorghum_production AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_sorghum_production IS DISTINCT FROM sorghum_production
UNION ALL
SELECT dist_code, year, 'sorghum_yield' AS measure, prev_sorghum_yield AS previous_value, sorghum_yield AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_sorghum_yield IS DISTINCT FROM sorghum_yield
UNION ALL
SELECT dist_code, year, 'pearl_millet_area' AS measure, prev_pearl_millet_area AS previous_value, pearl_millet_area AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_pearl_millet_area IS DISTINCT FROM pearl_millet_area
UNION ALL
SELECT dist_code, year, 'pearl_millet_production' AS measure, prev_pearl_millet_production AS previous_value, pearl_millet_production AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_pearl_millet_production IS DISTINCT FROM pearl_millet_production
UNION ALL
SELECT dist_code, year, 'pearl_millet_yield' AS measure, prev_pearl_millet_yield AS previous_value, pearl_millet_yield AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_pearl_millet_yield IS DISTINCT FROM pearl_millet_yield
UNION ALL
SELECT dist_code, year, 'maize_area' AS measure, prev_maize_area AS previous_value, maize_area AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_maize_area IS DISTINCT FROM maize_area
UNION ALL
SELECT dist_code, year, 'maize_production' AS measure, prev_maize_production AS previous_value, maize_production AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_maize_production IS DISTINCT FROM maize_production
UNION ALL
SELECT dist_code, year, 'maize_yield' AS measure, prev_maize_yield AS previous_value, maize_yield AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_maize_yield IS DISTINCT FROM maize_yield
UNION ALL
SELECT dist_code, year, 'finger_millet_area' AS measure, prev_finger_millet_area AS previous_value, finger_millet_area AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_finger_millet_area IS DISTINCT FROM finger_millet_area
UNION ALL
SELECT dist_code, year, 'finger_millet_production' AS measure, prev_finger_millet_production AS previous_value, finger_millet_production AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_finger_millet_production IS DISTINCT FROM finger_millet_production
UNION ALL
SELECT dist_code, year, 'finger_millet_yield' AS measure, prev_finger_millet_yield AS previous_value, finger_millet_yield AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_finger_millet_yield IS DISTINCT FROM finger_millet_yield
UNION ALL
SELECT dist_code, year, 'groundnut_area' AS measure, prev_groundnut_area AS previous_value, groundnut_area AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_groundnut_area IS DISTINCT FROM groundnut_area
UNION ALL
SELECT dist_code, year, 'groundnut_production' AS measure, prev_groundnut_production AS previous_value, groundnut_production AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_groundnut_production IS DISTINCT FROM groundnut_production
UNION ALL
SELECT dist_code, year, 'groundnut_yield' AS measure, prev_groundnut_yield AS previous_value, groundnut_yield AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_groundnut_yield IS DISTINCT FROM groundnut_yield
UNION ALL
SELECT dist_code, year, 'sunflower_area' AS measure, prev_sunflower_area AS previous_value, sunflower_area AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_sunflower_area IS DISTINCT FROM sunflower_area
UNION ALL
SELECT dist_code, year, 'sunflower_production' AS measure, prev_sunflower_production AS previous_value, sunflower_production AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_sunflower_production IS DISTINCT FROM sunflower_production
UNION ALL
SELECT dist_code, year, 'sunflower_yield' AS measure, prev_sunflower_yield AS previous_value, sunflower_yield AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_sunflower_yield IS DISTINCT FROM sunflower_yield
UNION ALL
SELECT dist_code, year, 'soyabean_area' AS measure, prev_soyabean_area AS previous_value, soyabean_area AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_soyabean_area IS DISTINCT FROM soyabean_area
UNION ALL
SELECT dist_code, year, 'soyabean_production' AS measure, prev_soyabean_production AS previous_value, soyabean_production AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_soyabean_production IS DISTINCT FROM soyabean_production
UNION ALL
SELECT dist_code, year, 'soyabean_yield' AS measure, prev_soyabean_yield AS previous_value, soyabean_yield AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_soyabean_yield IS DISTINCT FROM soyabean_yield
UNION ALL
SELECT dist_code, year, 'oilseeds_area' AS measure, prev_oilseeds_area AS previous_value, oilseeds_area AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_oilseeds_area IS DISTINCT FROM oilseeds_area
UNION ALL
SELECT dist_code, year, 'oilseeds_production' AS measure, prev_oilseeds_production AS previous_value, oilseeds_production AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_oilseeds_production IS DISTINCT FROM oilseeds_production
UNION ALL
SELECT dist_code, year, 'oilseeds_yield' AS measure, prev_oilseeds_yield AS previous_value, oilseeds_yield AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_oilseeds_yield IS DISTINCT FROM oilseeds_yield
UNION ALL
SELECT dist_code, year, 'sugarcane_area' AS measure, prev_sugarcane_area AS previous_value, sugarcane_area AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_sugarcane_area IS DISTINCT FROM sugarcane_area
UNION ALL
SELECT dist_code, year, 'sugarcane_production' AS measure, prev_sugarcane_production AS previous_value, sugarcane_production AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_sugarcane_production IS DISTINCT FROM sugarcane_production
UNION ALL
SELECT dist_code, year, 'sugarcane_yield' AS measure, prev_sugarcane_yield AS previous_value, sugarcane_yield AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_sugarcane_yield IS DISTINCT FROM sugarcane_yield
UNION ALL
SELECT dist_code, year, 'cotton_area' AS measure, prev_cotton_area AS previous_value, cotton_area AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_cotton_area IS DISTINCT FROM cotton_area
UNION ALL
SELECT dist_code, year, 'cotton_production' AS measure, prev_cotton_production AS previous_value, cotton_production AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_cotton_production IS DISTINCT FROM cotton_production
UNION ALL
SELECT dist_code, year, 'cotton_yield' AS measure, prev_cotton_yield AS previous_value, cotton_yield AS value,
       previous_loaded_at, previous_source_file, loaded_at, source_file
FROM ordered WHERE rn > 1 AND prev_cotton_yield IS DISTINCT FROM cotton_yield
