-- The first five rows ordered by every column, nulls first.
SELECT *
FROM district_crop_stats
ORDER BY dist_code ASC NULLS FIRST, year ASC NULLS FIRST, state_name ASC NULLS FIRST, dist_name ASC NULLS FIRST, rice_area ASC NULLS FIRST, rice_production ASC NULLS FIRST, rice_yield ASC NULLS FIRST, wheat_area ASC NULLS FIRST, wheat_production ASC NULLS FIRST, wheat_yield ASC NULLS FIRST, kharif_sorghum_area ASC NULLS FIRST, kharif_sorghum_production ASC NULLS FIRST, kharif_sorghum_yield ASC NULLS FIRST, rabi_sorghum_area ASC NULLS FIRST, rabi_sorghum_production ASC NULLS FIRST, rabi_sorghum_yield ASC NULLS FIRST, sorghum_area ASC NULLS FIRST, sorghum_production ASC NULLS FIRST, sorghum_yield ASC NULLS FIRST, pearl_millet_area ASC NULLS FIRST, pearl_millet_production ASC NULLS FIRST, pearl_millet_yield ASC NULLS FIRST, maize_area ASC NULLS FIRST, maize_production ASC NULLS FIRST, maize_yield ASC NULLS FIRST, finger_millet_area ASC NULLS FIRST, finger_millet_production ASC NULLS FIRST, finger_millet_yield ASC NULLS FIRST, groundnut_area ASC NULLS FIRST, groundnut_production ASC NULLS FIRST, groundnut_yield ASC NULLS FIRST, sunflower_area ASC NULLS FIRST, sunflower_production ASC NULLS FIRST, sunflower_yield ASC NULLS FIRST, soyabean_area ASC NULLS FIRST, soyabean_production ASC NULLS FIRST, soyabean_yield ASC NULLS FIRST, oilseeds_area ASC NULLS FIRST, oilseeds_production ASC NULLS FIRST, oilseeds_yield ASC NULLS FIRST, sugarcane_area ASC NULLS FIRST, sugarcane_production ASC NULLS FIRST, sugarcane_yield ASC NULLS FIRST, cotton_area ASC NULLS FIRST, cotton_production ASC NULLS FIRST, cotton_yield ASC NULLS FIRST
LIMIT 5
