-- Top 7 oilseeds states by production with total area and production per area.
SELECT
    state_name,
    oilseeds_production,
    oilseeds_area,
    CAST(oilseeds_production AS DOUBLE) / NULLIF(CAST(oilseeds_area AS DOUBLE), 0) AS oilseeds_yield
FROM (
    SELECT
        state_name,
        CAST(COALESCE(SUM(oilseeds_production), 0) AS BIGINT) AS oilseeds_production,
        CAST(COALESCE(SUM(oilseeds_area), 0) AS BIGINT) AS oilseeds_area
    FROM district_crop_stats
    WHERE state_name IS NOT NULL
    GROUP BY state_name
    ORDER BY oilseeds_production DESC NULLS LAST, state_name ASC NULLS FIRST
    LIMIT 7
)
