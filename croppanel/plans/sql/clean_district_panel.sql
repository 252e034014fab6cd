-- Raw lines whose 44 numeric panel columns are present, not NaN and >= 0,
-- with measures truncated toward zero.
SELECT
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
    CAST(TRUNC(cotton_yield) AS BIGINT) AS cotton_yield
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
