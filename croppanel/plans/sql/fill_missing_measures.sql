-- Every null crop measure replaced with 0.
SELECT
    dist_code,
    year,
    state_name,
    dist_name,
    COALESCE(rice_area, 0) AS rice_area,
    COALESCE(rice_production, 0) AS rice_production,
    COALESCE(rice_yield, 0) AS rice_yield,
    COALESCE(wheat_area, 0) AS wheat_area,
    COALESCE(wheat_production, 0) AS wheat_production,
    COALESCE(wheat_yield, 0) AS wheat_yield,
    COALESCE(kharif_sorghum_area, 0) AS kharif_sorghum_area,
    COALESCE(kharif_sorghum_production, 0) AS kharif_sorghum_production,
    COALESCE(kharif_sorghum_yield, 0) AS kharif_sorghum_yield,
    COALESCE(rabi_sorghum_area, 0) AS rabi_sorghum_area,
    COALESCE(rabi_sorghum_production, 0) AS rabi_sorghum_production,
    COALESCE(rabi_sorghum_yield, 0) AS rabi_sorghum_yield,
    COALESCE(sorghum_area, 0) AS sorghum_area,
    COALESCE(sorghum_production, 0) AS sorghum_production,
    COALESCE(sorghum_yield, 0) AS sorghum_yield,
    COALESCE(pearl_millet_area, 0) AS pearl_millet_area,
    COALESCE(pearl_millet_production, 0) AS pearl_millet_production,
    COALESCE(pearl_millet_yield, 0) AS pearl_millet_yield,
    COALESCE(maize_area, 0) AS maize_area,
    COALESCE(maize_production, 0) AS maize_production,
    COALESCE(maize_yield, 0) AS maize_yield,
    COALESCE(finger_millet_area, 0) AS finger_millet_area,
    COALESCE(finger_millet_production, 0) AS finger_millet_production,
    COALESCE(finger_millet_yield, 0) AS finger_millet_yield,
    COALESCE(groundnut_area, 0) AS groundnut_area,
    COALESCE(groundnut_production, 0) AS groundnut_production,
    COALESCE(groundnut_yield, 0) AS groundnut_yield,
    COALESCE(sunflower_area, 0) AS sunflower_area,
    COALESCE(sunflower_production, 0) AS sunflower_production,
    COALESCE(sunflower_yield, 0) AS sunflower_yield,
    COALESCE(soyabean_area, 0) AS soyabean_area,
    COALESCE(soyabean_production, 0) AS soyabean_production,
    COALESCE(soyabean_yield, 0) AS soyabean_yield,
    COALESCE(oilseeds_area, 0) AS oilseeds_area,
    COALESCE(oilseeds_production, 0) AS oilseeds_production,
    COALESCE(oilseeds_yield, 0) AS oilseeds_yield,
    COALESCE(sugarcane_area, 0) AS sugarcane_area,
    COALESCE(sugarcane_production, 0) AS sugarcane_production,
    COALESCE(sugarcane_yield, 0) AS sugarcane_yield,
    COALESCE(cotton_area, 0) AS cotton_area,
    COALESCE(cotton_production, 0) AS cotton_production,
    COALESCE(cotton_yield, 0) AS cotton_yield
FROM district_crop_stats
