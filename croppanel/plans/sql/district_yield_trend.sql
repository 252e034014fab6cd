-- Per district and crop, the least-squares change of yield per year.
SELECT
    dist_code,
    dist_name,
    'rice' AS crop,
    CAST(regr_count(rice_yield, year) AS BIGINT) AS n,
    CASE WHEN regr_count(rice_yield, year) >= 2
         THEN regr_sxy(rice_yield, year) / NULLIF(regr_sxx(rice_yield, year), 0) END AS yield_change_per_year
FROM district_crop_stats
GROUP BY dist_code, dist_name
UNION ALL
SELECT
    dist_code,
    dist_name,
    'wheat' AS crop,
    CAST(regr_count(wheat_yield, year) AS BIGINT) AS n,
    CASE WHEN regr_count(wheat_yield, year) >= 2
         THEN regr_sxy(wheat_yield, year) / NULLIF(regr_sxx(wheat_yield, year), 0) END AS yield_change_per_year
FROM district_crop_stats
GROUP BY dist_code, dist_name
UNION ALL
SELECT
    dist_code,
    dist_name,
    'maize' AS crop,
    CAST(regr_count(maize_yield, year) AS BIGINT) AS n,
    CASE WHEN regr_count(maize_yield, year) >= 2
         THEN regr_sxy(maize_yield, year) / NULLIF(regr_sxx(maize_yield, year), 0) END AS yield_change_per_year
FROM district_crop_stats
GROUP BY dist_code, dist_name
