-- Composite growth against the previous clean line in (source_file, line_no) order;
-- different lines at one position are ordered by their columns.
WITH clean AS (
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
        CAST(TRUNC(cotton_yield) AS BIGINT) AS cotton_yield,
        source_file,
        line_no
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
)
SELECT
    dist_code,
    year,
    state_name,
    dist_name,
    rice_area,
    rice_production,
    rice_yield,
    wheat_area,
    wheat_production,
    wheat_yield,
    kharif_sorghum_area,
    kharif_sorghum_production,
    kharif_sorghum_yield,
    rabi_sorghum_area,
    rabi_sorghum_production,
    rabi_sorghum_yield,
    sorghum_area,
    sorghum_production,
    sorghum_yield,
    pearl_millet_area,
    pearl_millet_production,
    pearl_millet_yield,
    maize_area,
    maize_production,
    maize_yield,
    finger_millet_area,
    finger_millet_production,
    finger_millet_yield,
    groundnut_area,
    groundnut_production,
    groundnut_yield,
    sunflower_area,
    sunflower_production,
    sunflower_yield,
    soyabean_area,
    soyabean_production,
    soyabean_yield,
    oilseeds_area,
    oilseeds_production,
    oilseeds_yield,
    sugarcane_area,
    sugarcane_production,
    sugarcane_yield,
    cotton_area,
    cotton_production,
    cotton_yield,
    CASE WHEN ROW_NUMBER() OVER w = 1 THEN CAST(0 AS BIGINT)
        ELSE CAST(round_even(round_even((((CASE WHEN CAST(LAG(rice_area) OVER w AS DOUBLE) <> 0 THEN (CAST(rice_area AS DOUBLE) - CAST(LAG(rice_area) OVER w AS DOUBLE)) / CAST(LAG(rice_area) OVER w AS DOUBLE) * 100 ELSE 0.0 END)
            + (CASE WHEN CAST(LAG(rice_production) OVER w AS DOUBLE) <> 0 THEN (CAST(rice_production AS DOUBLE) - CAST(LAG(rice_production) OVER w AS DOUBLE)) / CAST(LAG(rice_production) OVER w AS DOUBLE) * 100 ELSE 0.0 END)
            + (CASE WHEN CAST(LAG(rice_yield) OVER w AS DOUBLE) <> 0 THEN (CAST(rice_yield AS DOUBLE) - CAST(LAG(rice_yield) OVER w AS DOUBLE)) / CAST(LAG(rice_yield) OVER w AS DOUBLE) * 100 ELSE 0.0 END)) / 3) * 100, 0) / 100, 0) AS BIGINT) END AS rice_growth,
    CASE WHEN ROW_NUMBER() OVER w = 1 THEN CAST(0 AS BIGINT)
        ELSE CAST(round_even(round_even((((CASE WHEN CAST(LAG(wheat_area) OVER w AS DOUBLE) <> 0 THEN (CAST(wheat_area AS DOUBLE) - CAST(LAG(wheat_area) OVER w AS DOUBLE)) / CAST(LAG(wheat_area) OVER w AS DOUBLE) * 100 ELSE 0.0 END)
            + (CASE WHEN CAST(LAG(wheat_production) OVER w AS DOUBLE) <> 0 THEN (CAST(wheat_production AS DOUBLE) - CAST(LAG(wheat_production) OVER w AS DOUBLE)) / CAST(LAG(wheat_production) OVER w AS DOUBLE) * 100 ELSE 0.0 END)
            + (CASE WHEN CAST(LAG(wheat_yield) OVER w AS DOUBLE) <> 0 THEN (CAST(wheat_yield AS DOUBLE) - CAST(LAG(wheat_yield) OVER w AS DOUBLE)) / CAST(LAG(wheat_yield) OVER w AS DOUBLE) * 100 ELSE 0.0 END)) / 3) * 100, 0) / 100, 0) AS BIGINT) END AS wheat_growth,
    CASE WHEN ROW_NUMBER() OVER w = 1 THEN CAST(0 AS BIGINT)
        ELSE CAST(round_even(round_even((((CASE WHEN CAST(LAG(kharif_sorghum_area) OVER w AS DOUBLE) <> 0 THEN (CAST(kharif_sorghum_area AS DOUBLE) - CAST(LAG(kharif_sorghum_area) OVER w AS DOUBLE)) / CAST(LAG(kharif_sorghum_area) OVER w AS DOUBLE) * 100 ELSE 0.0 END)
            + (CASE WHEN CAST(LAG(kharif_sorghum_production) OVER w AS DOUBLE) <> 0 THEN (CAST(kharif_sorghum_production AS DOUBLE) - CAST(LAG(kharif_sorghum_production) OVER w AS DOUBLE)) / CAST(LAG(kharif_sorghum_production) OVER w AS DOUBLE) * 100 ELSE 0.0 END)
            + (CASE WHEN CAST(LAG(kharif_sorghum_yield) OVER w AS DOUBLE) <> 0 THEN (CAST(kharif_sorghum_yield AS DOUBLE) - CAST(LAG(kharif_sorghum_yield) OVER w AS DOUBLE)) / CAST(LAG(kharif_sorghum_yield) OVER w AS DOUBLE) * 100 ELSE 0.0 END)) / 3) * 100, 0) / 100, 0) AS BIGINT) END AS kharif_sorghum_growth,
    CASE WHEN ROW_NUMBER() OVER w = 1 THEN CAST(0 AS BIGINT)
        ELSE CAST(round_even(round_even((((CASE WHEN CAST(LAG(rabi_sorghum_area) OVER w AS DOUBLE) <> 0 THEN (CAST(rabi_sorghum_area AS DOUBLE) - CAST(LAG(rabi_sorghum_area) OVER w AS DOUBLE)) / CAST(LAG(rabi_sorghum_area) OVER w AS DOUBLE) * 100 ELSE 0.0 END)
            + (CASE WHEN CAST(LAG(rabi_sorghum_production) OVER w AS DOUBLE) <> 0 THEN (CAST(rabi_sorghum_production AS DOUBLE) - CAST(LAG(rabi_sorghum_production) OVER w AS DOUBLE)) / CAST(LAG(rabi_sorghum_production) OVER w AS DOUBLE) * 100 ELSE 0.0 END)
            + (CASE WHEN CAST(LAG(rabi_sorghum_yield) OVER w AS DOUBLE) <> 0 THEN (CAST(rabi_sorghum_yield AS DOUBLE) - CAST(LAG(rabi_sorghum_yield) OVER w AS DOUBLE)) / CAST(LAG(rabi_sorghum_yield) OVER w AS DOUBLE) * 100 ELSE 0.0 END)) / 3) * 100, 0) / 100, 0) AS BIGINT) END AS rabi_sorghum_growth,
    CASE WHEN ROW_NUMBER() OVER w = 1 THEN CAST(0 AS BIGINT)
        ELSE CAST(round_even(round_even((((CASE WHEN CAST(LAG(sorghum_area) OVER w AS DOUBLE) <> 0 THEN (CAST(sorghum_area AS DOUBLE) - CAST(LAG(sorghum_area) OVER w AS DOUBLE)) / CAST(LAG(sorghum_area) OVER w AS DOUBLE) * 100 ELSE 0.0 END)
            + (CASE WHEN CAST(LAG(sorghum_production) OVER w AS DOUBLE) <> 0 THEN (CAST(sorghum_production AS DOUBLE) - CAST(LAG(sorghum_production) OVER w AS DOUBLE)) / CAST(LAG(sorghum_production) OVER w AS DOUBLE) * 100 ELSE 0.0 END)
            + (CASE WHEN CAST(LAG(sorghum_yield) OVER w AS DOUBLE) <> 0 THEN (CAST(sorghum_yield AS DOUBLE) - CAST(LAG(sorghum_yield) OVER w AS DOUBLE)) / CAST(LAG(sorghum_yield) OVER w AS DOUBLE) * 100 ELSE 0.0 END)) / 3) * 100, 0) / 100, 0) AS BIGINT) END AS sorghum_growth,
    CASE WHEN ROW_NUMBER() OVER w = 1 THEN CAST(0 AS BIGINT)
        ELSE CAST(round_even(round_even((((CASE WHEN CAST(LAG(pearl_millet_area) OVER w AS DOUBLE) <> 0 THEN (CAST(pearl_millet_area AS DOUBLE) - CAST(LAG(pearl_millet_area) OVER w AS DOUBLE)) / CAST(LAG(pearl_millet_area) OVER w AS DOUBLE) * 100 ELSE 0.0 END)
            + (CASE WHEN CAST(LAG(pearl_millet_production) OVER w AS DOUBLE) <> 0 THEN (CAST(pearl_millet_production AS DOUBLE) - CAST(LAG(pearl_millet_production) OVER w AS DOUBLE)) / CAST(LAG(pearl_millet_production) OVER w AS DOUBLE) * 100 ELSE 0.0 END)
            + (CASE WHEN CAST(LAG(pearl_millet_yield) OVER w AS DOUBLE) <> 0 THEN (CAST(pearl_millet_yield AS DOUBLE) - CAST(LAG(pearl_millet_yield) OVER w AS DOUBLE)) / CAST(LAG(pearl_millet_yield) OVER w AS DOUBLE) * 100 ELSE 0.0 END)) / 3) * 100, 0) / 100, 0) AS BIGINT) END AS pearl_millet_growth,
    CASE WHEN ROW_NUMBER() OVER w = 1 THEN CAST(0 AS BIGINT)
        ELSE CAST(round_even(round_even((((CASE WHEN CAST(LAG(maize_area) OVER w AS DOUBLE) <> 0 THEN (CAST(maize_area AS DOUBLE) - CAST(LAG(maize_area) OVER w AS DOUBLE)) / CAST(LAG(maize_area) OVER w AS DOUBLE) * 100 ELSE 0.0 END)
            + (CASE WHEN CAST(LAG(maize_production) OVER w AS DOUBLE) <> 0 THEN (CAST(maize_production AS DOUBLE) - CAST(LAG(maize_production) OVER w AS DOUBLE)) / CAST(LAG(maize_production) OVER w AS DOUBLE) * 100 ELSE 0.0 END)
            + (CASE WHEN CAST(LAG(maize_yield) OVER w AS DOUBLE) <> 0 THEN (CAST(maize_yield AS DOUBLE) - CAST(LAG(maize_yield) OVER w AS DOUBLE)) / CAST(LAG(maize_yield) OVER w AS DOUBLE) * 100 ELSE 0.0 END)) / 3) * 100, 0) / 100, 0) AS BIGINT) END AS maize_growth,
    CASE WHEN ROW_NUMBER() OVER w = 1 THEN CAST(0 AS BIGINT)
        ELSE CAST(round_even(round_even((((CASE WHEN CAST(LAG(finger_millet_area) OVER w AS DOUBLE) <> 0 THEN (CAST(finger_millet_area AS DOUBLE) - CAST(LAG(finger_millet_area) OVER w AS DOUBLE)) / CAST(LAG(finger_millet_area) OVER w AS DOUBLE) * 100 ELSE 0.0 END)
            + (CASE WHEN CAST(LAG(finger_millet_production) OVER w AS DOUBLE) <> 0 THEN (CAST(finger_millet_production AS DOUBLE) - CAST(LAG(finger_millet_production) OVER w AS DOUBLE)) / CAST(LAG(finger_millet_production) OVER w AS DOUBLE) * 100 ELSE 0.0 END)
            + (CASE WHEN CAST(LAG(finger_millet_yield) OVER w AS DOUBLE) <> 0 THEN (CAST(finger_millet_yield AS DOUBLE) - CAST(LAG(finger_millet_yield) OVER w AS DOUBLE)) / CAST(LAG(finger_millet_yield) OVER w AS DOUBLE) * 100 ELSE 0.0 END)) / 3) * 100, 0) / 100, 0) AS BIGINT) END AS finger_millet_growth,
    CASE WHEN ROW_NUMBER() OVER w = 1 THEN CAST(0 AS BIGINT)
        ELSE CAST(round_even(round_even((((CASE WHEN CAST(LAG(groundnut_area) OVER w AS DOUBLE) <> 0 THEN (CAST(groundnut_area AS DOUBLE) - CAST(LAG(groundnut_area) OVER w AS DOUBLE)) / CAST(LAG(groundnut_area) OVER w AS DOUBLE) * 100 ELSE 0.0 END)
            + (CASE WHEN CAST(LAG(groundnut_production) OVER w AS DOUBLE) <> 0 THEN (CAST(groundnut_production AS DOUBLE) - CAST(LAG(groundnut_production) OVER w AS DOUBLE)) / CAST(LAG(groundnut_production) OVER w AS DOUBLE) * 100 ELSE 0.0 END)
            + (CASE WHEN CAST(LAG(groundnut_yield) OVER w AS DOUBLE) <> 0 THEN (CAST(groundnut_yield AS DOUBLE) - CAST(LAG(groundnut_yield) OVER w AS DOUBLE)) / CAST(LAG(groundnut_yield) OVER w AS DOUBLE) * 100 ELSE 0.0 END)) / 3) * 100, 0) / 100, 0) AS BIGINT) END AS groundnut_growth,
    CASE WHEN ROW_NUMBER() OVER w = 1 THEN CAST(0 AS BIGINT)
        ELSE CAST(round_even(round_even((((CASE WHEN CAST(LAG(sunflower_area) OVER w AS DOUBLE) <> 0 THEN (CAST(sunflower_area AS DOUBLE) - CAST(LAG(sunflower_area) OVER w AS DOUBLE)) / CAST(LAG(sunflower_area) OVER w AS DOUBLE) * 100 ELSE 0.0 END)
            + (CASE WHEN CAST(LAG(sunflower_production) OVER w AS DOUBLE) <> 0 THEN (CAST(sunflower_production AS DOUBLE) - CAST(LAG(sunflower_production) OVER w AS DOUBLE)) / CAST(LAG(sunflower_production) OVER w AS DOUBLE) * 100 ELSE 0.0 END)
            + (CASE WHEN CAST(LAG(sunflower_yield) OVER w AS DOUBLE) <> 0 THEN (CAST(sunflower_yield AS DOUBLE) - CAST(LAG(sunflower_yield) OVER w AS DOUBLE)) / CAST(LAG(sunflower_yield) OVER w AS DOUBLE) * 100 ELSE 0.0 END)) / 3) * 100, 0) / 100, 0) AS BIGINT) END AS sunflower_growth,
    CASE WHEN ROW_NUMBER() OVER w = 1 THEN CAST(0 AS BIGINT)
        ELSE CAST(round_even(round_even((((CASE WHEN CAST(LAG(soyabean_area) OVER w AS DOUBLE) <> 0 THEN (CAST(soyabean_area AS DOUBLE) - CAST(LAG(soyabean_area) OVER w AS DOUBLE)) / CAST(LAG(soyabean_area) OVER w AS DOUBLE) * 100 ELSE 0.0 END)
            + (CASE WHEN CAST(LAG(soyabean_production) OVER w AS DOUBLE) <> 0 THEN (CAST(soyabean_production AS DOUBLE) - CAST(LAG(soyabean_production) OVER w AS DOUBLE)) / CAST(LAG(soyabean_production) OVER w AS DOUBLE) * 100 ELSE 0.0 END)
            + (CASE WHEN CAST(LAG(soyabean_yield) OVER w AS DOUBLE) <> 0 THEN (CAST(soyabean_yield AS DOUBLE) - CAST(LAG(soyabean_yield) OVER w AS DOUBLE)) / CAST(LAG(soyabean_yield) OVER w AS DOUBLE) * 100 ELSE 0.0 END)) / 3) * 100, 0) / 100, 0) AS BIGINT) END AS soyabean_growth,
    CASE WHEN ROW_NUMBER() OVER w = 1 THEN CAST(0 AS BIGINT)
        ELSE CAST(round_even(round_even((((CASE WHEN CAST(LAG(oilseeds_area) OVER w AS DOUBLE) <> 0 THEN (CAST(oilseeds_area AS DOUBLE) - CAST(LAG(oilseeds_area) OVER w AS DOUBLE)) / CAST(LAG(oilseeds_area) OVER w AS DOUBLE) * 100 ELSE 0.0 END)
            + (CASE WHEN CAST(LAG(oilseeds_production) OVER w AS DOUBLE) <> 0 THEN (CAST(oilseeds_production AS DOUBLE) - CAST(LAG(oilseeds_production) OVER w AS DOUBLE)) / CAST(LAG(oilseeds_production) OVER w AS DOUBLE) * 100 ELSE 0.0 END)
            + (CASE WHEN CAST(LAG(oilseeds_yield) OVER w AS DOUBLE) <> 0 THEN (CAST(oilseeds_yield AS DOUBLE) - CAST(LAG(oilseeds_yield) OVER w AS DOUBLE)) / CAST(LAG(oilseeds_yield) OVER w AS DOUBLE) * 100 ELSE 0.0 END)) / 3) * 100, 0) / 100, 0) AS BIGINT) END AS oilseeds_growth,
    CASE WHEN ROW_NUMBER() OVER w = 1 THEN CAST(0 AS BIGINT)
        ELSE CAST(round_even(round_even((((CASE WHEN CAST(LAG(sugarcane_area) OVER w AS DOUBLE) <> 0 THEN (CAST(sugarcane_area AS DOUBLE) - CAST(LAG(sugarcane_area) OVER w AS DOUBLE)) / CAST(LAG(sugarcane_area) OVER w AS DOUBLE) * 100 ELSE 0.0 END)
            + (CASE WHEN CAST(LAG(sugarcane_production) OVER w AS DOUBLE) <> 0 THEN (CAST(sugarcane_production AS DOUBLE) - CAST(LAG(sugarcane_production) OVER w AS DOUBLE)) / CAST(LAG(sugarcane_production) OVER w AS DOUBLE) * 100 ELSE 0.0 END)
            + (CASE WHEN CAST(LAG(sugarcane_yield) OVER w AS DOUBLE) <> 0 THEN (CAST(sugarcane_yield AS DOUBLE) - CAST(LAG(sugarcane_yield) OVER w AS DOUBLE)) / CAST(LAG(sugarcane_yield) OVER w AS DOUBLE) * 100 ELSE 0.0 END)) / 3) * 100, 0) / 100, 0) AS BIGINT) END AS sugarcane_growth,
    CASE WHEN ROW_NUMBER() OVER w = 1 THEN CAST(0 AS BIGINT)
        ELSE CAST(round_even(round_even((((CASE WHEN CAST(LAG(cotton_area) OVER w AS DOUBLE) <> 0 THEN (CAST(cotton_area AS DOUBLE) - CAST(LAG(cotton_area) OVER w AS DOUBLE)) / CAST(LAG(cotton_area) OVER w AS DOUBLE) * 100 ELSE 0.0 END)
            + (CASE WHEN CAST(LAG(cotton_production) OVER w AS DOUBLE) <> 0 THEN (CAST(cotton_production AS DOUBLE) - CAST(LAG(cotton_production) OVER w AS DOUBLE)) / CAST(LAG(cotton_production) OVER w AS DOUBLE) * 100 ELSE 0.0 END)
            + (CASE WHEN CAST(LAG(cotton_yield) OVER w AS DOUBLE) <> 0 THEN (CAST(cotton_yield AS DOUBLE) - CAST(LAG(cotton_yield) OVER w AS DOUBLE)) / CAST(LAG(cotton_yield) OVER w AS DOUBLE) * 100 ELSE 0.0 END)) / 3) * 100, 0) / 100, 0) AS BIGINT) END AS cotton_growth
FROM clean
WINDOW w AS (ORDER BY source_file, line_no, dist_code ASC NULLS FIRST, year ASC NULLS FIRST, state_name ASC NULLS FIRST, dist_name ASC NULLS FIRST, rice_area ASC NULLS FIRST, rice_production ASC NULLS FIRST, rice_yield ASC NULLS FIRST, wheat_area ASC NULLS FIRST, wheat_production ASC NULLS FIRST, wheat_yield ASC NULLS FIRST, kharif_sorghum_area ASC NULLS FIRST, kharif_sorghum_production ASC NULLS FIRST, kharif_sorghum_yield ASC NULLS FIRST, rabi_sorghum_area ASC NULLS FIRST, rabi_sorghum_production ASC NULLS FIRST, rabi_sorghum_yield ASC NULLS FIRST, sorghum_area ASC NULLS FIRST, sorghum_production ASC NULLS FIRST, sorghum_yield ASC NULLS FIRST, pearl_millet_area ASC NULLS FIRST, pearl_millet_production ASC NULLS FIRST, pearl_millet_yield ASC NULLS FIRST, maize_area ASC NULLS FIRST, maize_production ASC NULLS FIRST, maize_yield ASC NULLS FIRST, finger_millet_area ASC NULLS FIRST, finger_millet_production ASC NULLS FIRST, finger_millet_yield ASC NULLS FIRST, groundnut_area ASC NULLS FIRST, groundnut_production ASC NULLS FIRST, groundnut_yield ASC NULLS FIRST, sunflower_area ASC NULLS FIRST, sunflower_production ASC NULLS FIRST, sunflower_yield ASC NULLS FIRST, soyabean_area ASC NULLS FIRST, soyabean_production ASC NULLS FIRST, soyabean_yield ASC NULLS FIRST, oilseeds_area ASC NULLS FIRST, oilseeds_production ASC NULLS FIRST, oilseeds_yield ASC NULLS FIRST, sugarcane_area ASC NULLS FIRST, sugarcane_production ASC NULLS FIRST, sugarcane_yield ASC NULLS FIRST, cotton_area ASC NULLS FIRST, cotton_production ASC NULLS FIRST, cotton_yield ASC NULLS FIRST)
