-- Top 5 soyabean states by production with total area and production per area.
SELECT
    state_name,
    soyabean_production,
    soyabean_area,
    CAST(soyabean_production AS DOUBLE) / NULLIF(CAST(soyabean_area AS DOUBLE), 0) AS soyabean_yield
FROM (
    SELECT
        state_name,
        CAST(COALESCE(SUM(soyabean_production), 0) AS BIGINT) AS soyabean_production,
        CAST(COALESCE(SUM(soyabean_area), 0) AS BIGINT) AS soyabean_area
    FROM district_crop_stats
    WHERE state_name IS NOT NULL
    GROUP BY state_name
    ORDER BY soyabean_production DESC NULLS LAST, state_name ASC NULLS FIRST
    LIMIT 5
)
