-- Mean rice, wheat and maize area and production of the first ten districts by code,
-- rounded half away from zero to 4 decimals.
SELECT
    dist_code,
    dist_name,
    CASE WHEN COUNT(rice_area) > 0 THEN CAST(SIGN(SUM(rice_area)) * ((2 * ABS(CAST(SUM(rice_area) AS HUGEINT)) * 10000 + COUNT(rice_area)) // (2 * COUNT(rice_area))) AS DOUBLE) / 10000 END AS avg_rice_area,
    CASE WHEN COUNT(rice_production) > 0 THEN CAST(SIGN(SUM(rice_production)) * ((2 * ABS(CAST(SUM(rice_production) AS HUGEINT)) * 10000 + COUNT(rice_production)) // (2 * COUNT(rice_production))) AS DOUBLE) / 10000 END AS avg_rice_production,
    CASE WHEN COUNT(wheat_area) > 0 THEN CAST(SIGN(SUM(wheat_area)) * ((2 * ABS(CAST(SUM(wheat_area) AS HUGEINT)) * 10000 + COUNT(wheat_area)) // (2 * COUNT(wheat_area))) AS DOUBLE) / 10000 END AS avg_wheat_area,
    CASE WHEN COUNT(wheat_production) > 0 THEN CAST(SIGN(SUM(wheat_production)) * ((2 * ABS(CAST(SUM(wheat_production) AS HUGEINT)) * 10000 + COUNT(wheat_production)) // (2 * COUNT(wheat_production))) AS DOUBLE) / 10000 END AS avg_wheat_production,
    CASE WHEN COUNT(maize_area) > 0 THEN CAST(SIGN(SUM(maize_area)) * ((2 * ABS(CAST(SUM(maize_area) AS HUGEINT)) * 10000 + COUNT(maize_area)) // (2 * COUNT(maize_area))) AS DOUBLE) / 10000 END AS avg_maize_area,
    CASE WHEN COUNT(maize_production) > 0 THEN CAST(SIGN(SUM(maize_production)) * ((2 * ABS(CAST(SUM(maize_production) AS HUGEINT)) * 10000 + COUNT(maize_production)) // (2 * COUNT(maize_production))) AS DOUBLE) / 10000 END AS avg_maize_production
FROM district_crop_stats
GROUP BY dist_code, dist_name
ORDER BY dist_code ASC NULLS FIRST, dist_name ASC NULLS FIRST
LIMIT 10
