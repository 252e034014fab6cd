-- Pearson r between yearly area and production per district and crop.
SELECT
    dist_code,
    dist_name,
    regr_sxy(rice_production, rice_area) / NULLIF(SQRT(regr_sxx(rice_production, rice_area) * regr_syy(rice_production, rice_area)), 0) AS rice_r,
    regr_sxy(wheat_production, wheat_area) / NULLIF(SQRT(regr_sxx(wheat_production, wheat_area) * regr_syy(wheat_production, wheat_area)), 0) AS wheat_r,
    regr_sxy(maize_production, maize_area) / NULLIF(SQRT(regr_sxx(maize_production, maize_area) * regr_syy(maize_production, maize_area)), 0) AS maize_r
FROM district_crop_stats
GROUP BY dist_code, dist_name
