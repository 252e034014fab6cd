-- Pearson r between area and production per crop over complete rows.
WITH complete AS (
    SELECT * FROM district_crop_stats WHERE rice_area IS NOT NULL AND rice_production IS NOT NULL AND wheat_area IS NOT NULL AND wheat_production IS NOT NULL AND maize_area IS NOT NULL AND maize_production IS NOT NULL
)
SELECT 'rice' AS crop, regr_sxy(rice_production, rice_area) / NULLIF(SQRT(regr_sxx(rice_production, rice_area) * regr_syy(rice_production, rice_area)), 0) AS correlation FROM complete
UNION ALL
SELECT 'wheat' AS crop, regr_sxy(wheat_production, wheat_area) / NULLIF(SQRT(regr_sxx(wheat_production, wheat_area) * regr_syy(wheat_production, wheat_area)), 0) AS correlation FROM complete
UNION ALL
SELECT 'maize' AS crop, regr_sxy(maize_production, maize_area) / NULLIF(SQRT(regr_sxx(maize_production, maize_area) * regr_syy(maize_production, maize_area)), 0) AS correlation FROM complete
