-- count, mean, sample std, min, interpolated quartiles and max of every numeric raw column.
SELECT 'dist_code' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CAST(dist_code AS DOUBLE) AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'year' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CAST(year AS DOUBLE) AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'state_code' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CAST(state_code AS DOUBLE) AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'rice_area' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(rice_area AS VARCHAR) = 'nan' THEN rice_area END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'rice_production' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(rice_production AS VARCHAR) = 'nan' THEN rice_production END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'rice_yield' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(rice_yield AS VARCHAR) = 'nan' THEN rice_yield END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'wheat_area' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(wheat_area AS VARCHAR) = 'nan' THEN wheat_area END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'wheat_production' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(wheat_production AS VARCHAR) = 'nan' THEN wheat_production END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'wheat_yield' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(wheat_yield AS VARCHAR) = 'nan' THEN wheat_yield END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'kharif_sorghum_area' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(kharif_sorghum_area AS VARCHAR) = 'nan' THEN kharif_sorghum_area END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'kharif_sorghum_production' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(kharif_sorghum_production AS VARCHAR) = 'nan' THEN kharif_sorghum_production END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'kharif_sorghum_yield' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(kharif_sorghum_yield AS VARCHAR) = 'nan' THEN kharif_sorghum_yield END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'rabi_sorghum_area' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(rabi_sorghum_area AS VARCHAR) = 'nan' THEN rabi_sorghum_area END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'rabi_sorghum_production' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(rabi_sorghum_production AS VARCHAR) = 'nan' THEN rabi_sorghum_production END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'rabi_sorghum_yield' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(rabi_sorghum_yield AS VARCHAR) = 'nan' THEN rabi_sorghum_yield END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'sorghum_area' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(sorghum_area AS VARCHAR) = 'nan' THEN sorghum_area END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'sorghum_production' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(sorghum_production AS VARCHAR) = 'nan' THEN sorghum_production END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'sorghum_yield' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(sorghum_yield AS VARCHAR) = 'nan' THEN sorghum_yield END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'pearl_millet_area' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(pearl_millet_area AS VARCHAR) = 'nan' THEN pearl_millet_area END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'pearl_millet_production' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(pearl_millet_production AS VARCHAR) = 'nan' THEN pearl_millet_production END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'pearl_millet_yield' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(pearl_millet_yield AS VARCHAR) = 'nan' THEN pearl_millet_yield END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'maize_area' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(maize_area AS VARCHAR) = 'nan' THEN maize_area END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'maize_production' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(maize_production AS VARCHAR) = 'nan' THEN maize_production END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'maize_yield' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(maize_yield AS VARCHAR) = 'nan' THEN maize_yield END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'finger_millet_area' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(finger_millet_area AS VARCHAR) = 'nan' THEN finger_millet_area END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'finger_millet_production' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(finger_millet_production AS VARCHAR) = 'nan' THEN finger_millet_production END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'finger_millet_yield' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(finger_millet_yield AS VARCHAR) = 'nan' THEN finger_millet_yield END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'groundnut_area' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(groundnut_area AS VARCHAR) = 'nan' THEN groundnut_area END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'groundnut_production' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(groundnut_production AS VARCHAR) = 'nan' THEN groundnut_production END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'groundnut_yield' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(groundnut_yield AS VARCHAR) = 'nan' THEN groundnut_yield END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'sunflower_area' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(sunflower_area AS VARCHAR) = 'nan' THEN sunflower_area END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'sunflower_production' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(sunflower_production AS VARCHAR) = 'nan' THEN sunflower_production END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'sunflower_yield' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(sunflower_yield AS VARCHAR) = 'nan' THEN sunflower_yield END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'soyabean_area' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(soyabean_area AS VARCHAR) = 'nan' THEN soyabean_area END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'soyabean_production' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(soyabean_production AS VARCHAR) = 'nan' THEN soyabean_production END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'soyabean_yield' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(soyabean_yield AS VARCHAR) = 'nan' THEN soyabean_yield END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'oilseeds_area' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(oilseeds_area AS VARCHAR) = 'nan' THEN oilseeds_area END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'oilseeds_production' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(oilseeds_production AS VARCHAR) = 'nan' THEN oilseeds_production END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'oilseeds_yield' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(oilseeds_yield AS VARCHAR) = 'nan' THEN oilseeds_yield END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'sugarcane_area' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(sugarcane_area AS VARCHAR) = 'nan' THEN sugarcane_area END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'sugarcane_production' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(sugarcane_production AS VARCHAR) = 'nan' THEN sugarcane_production END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'sugarcane_yield' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(sugarcane_yield AS VARCHAR) = 'nan' THEN sugarcane_yield END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'cotton_area' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(cotton_area AS VARCHAR) = 'nan' THEN cotton_area END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'cotton_production' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(cotton_production AS VARCHAR) = 'nan' THEN cotton_production END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'cotton_yield' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(cotton_yield AS VARCHAR) = 'nan' THEN cotton_yield END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'other_area' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CASE WHEN NOT CAST(other_area AS VARCHAR) = 'nan' THEN other_area END AS DOUBLE) AS v FROM district_crop_raw)
UNION ALL
SELECT 'line_no' AS "column", COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50, QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM (SELECT CAST(CAST(line_no AS DOUBLE) AS DOUBLE) AS v FROM district_crop_raw)
