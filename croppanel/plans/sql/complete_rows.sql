-- Rows with no missing column.
SELECT *
FROM district_crop_stats
WHERE dist_code IS NOT NULL
  AND year IS NOT NULL
  AND state_name IS NOT NULL
  AND dist_name IS NOT NULL
  AND rice_area IS NOT NULL
  AND rice_production IS NOT NULL
  AND rice_yield IS NOT NULL
  AND wheat_area IS NOT NULL
  AND wheat_production IS NOT NULL
  AND wheat_yield IS NOT NULL
  AND kharif_sorghum_area IS NOT NULL
  AND kharif_sorghum_production IS NOT NULL
  AND kharif_sorghum_yield IS NOT NULL
  AND rabi_sorghum_area IS NOT NULL
  AND rabi_sorghum_production IS NOT NULL
  AND rabi_sorghum_yield IS NOT NULL
  AND sorghum_area IS NOT NULL
  AND sorghum_production IS NOT NULL
  AND sorghum_yield IS NOT NULL
  AND pearl_millet_area IS NOT NULL
  AND pearl_millet_production IS NOT NULL
  AND pearl_millet_yield IS NOT NULL
  AND maize_area IS NOT NULL
  AND maize_production IS NOT NULL
  AND maize_yield IS NOT NULL
  AND finger_millet_area IS NOT NULL
  AND finger_millet_production IS NOT NULL
  AND finger_millet_yield IS NOT NULL
  AND groundnut_area IS NOT NULL
  AND groundnut_production IS NOT NULL
  AND groundnut_yield IS NOT NULL
  AND sunflower_area IS NOT NULL
  AND sunflower_production IS NOT NULL
  AND sunflower_yield IS NOT NULL
  AND soyabean_area IS NOT NULL
  AND soyabean_production IS NOT NULL
  AND soyabean_yield IS NOT NULL
  AND oilseeds_area IS NOT NULL
  AND oilseeds_production IS NOT NULL
  AND oilseeds_yield IS NOT NULL
  AND sugarcane_area IS NOT NULL
  AND sugarcane_production IS NOT NULL
  AND sugarcane_yield IS NOT NULL
  AND cotton_area IS NOT NULL
  AND cotton_production IS NOT NULL
  AND cotton_yield IS NOT NULL
