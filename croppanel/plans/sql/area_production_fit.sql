-- Least-squares line of production on area per crop over complete rows.
WITH complete AS (
    SELECT * FROM district_crop_stats WHERE rice_area IS NOT NULL AND rice_production IS NOT NULL AND wheat_area IS NOT NULL AND wheat_production IS NOT NULL AND maize_area IS NOT NULL AND maize_production IS NOT NULL
)
SELECT
    'rice' AS crop,
    CAST(COUNT(*) AS BIGINT) AS n,
    CASE WHEN COUNT(*) >= 2 THEN regr_sxy(rice_production, rice_area) / NULLIF(regr_sxx(rice_production, rice_area), 0) END AS slope,
    CASE WHEN COUNT(*) >= 2 THEN regr_avgy(rice_production, rice_area)
        - regr_sxy(rice_production, rice_area) / NULLIF(regr_sxx(rice_production, rice_area), 0) * regr_avgx(rice_production, rice_area) END AS intercept
FROM complete
UNION ALL
SELECT
    'wheat' AS crop,
    CAST(COUNT(*) AS BIGINT) AS n,
    CASE WHEN COUNT(*) >= 2 THEN regr_sxy(wheat_production, wheat_area) / NULLIF(regr_sxx(wheat_production, wheat_area), 0) END AS slope,
    CASE WHEN COUNT(*) >= 2 THEN regr_avgy(wheat_production, wheat_area)
        - regr_sxy(wheat_production, wheat_area) / NULLIF(regr_sxx(wheat_production, wheat_area), 0) * regr_avgx(wheat_production, wheat_area) END AS intercept
FROM complete
UNION ALL
SELECT
    'maize' AS crop,
    CAST(COUNT(*) AS BIGINT) AS n,
    CASE WHEN COUNT(*) >= 2 THEN regr_sxy(maize_production, maize_area) / NULLIF(regr_sxx(maize_production, maize_area), 0) END AS slope,
    CASE WHEN COUNT(*) >= 2 THEN regr_avgy(maize_production, maize_area)
        - regr_sxy(maize_production, maize_area) / NULLIF(regr_sxx(maize_production, maize_area), 0) * regr_avgx(maize_production, maize_area) END AS intercept
FROM complete
