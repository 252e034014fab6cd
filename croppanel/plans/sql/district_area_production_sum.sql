-- Total rice, wheat and maize area and production of the first ten districts by code.
SELECT
    dist_code,
    dist_name,
    CAST(SUM(rice_area) AS BIGINT) AS rice_area,
    CAST(SUM(rice_production) AS BIGINT) AS rice_production,
    CAST(SUM(wheat_area) AS BIGINT) AS wheat_area,
    CAST(SUM(wheat_production) AS BIGINT) AS wheat_production,
    CAST(SUM(maize_area) AS BIGINT) AS maize_area,
    CAST(SUM(maize_production) AS BIGINT) AS maize_production
FROM district_crop_stats
GROUP BY dist_code, dist_name
ORDER BY dist_code ASC NULLS FIRST, dist_name ASC NULLS FIRST
LIMIT 10
