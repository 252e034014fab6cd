-- The seven largest rice states with a whole-number label per total.
SELECT state_name, rice_production, CAST(rice_production AS VARCHAR) AS Production_Label
FROM (
    SELECT state_name, CAST(COALESCE(SUM(rice_production), 0) AS BIGINT) AS rice_production
    FROM district_crop_stats
    WHERE state_name IS NOT NULL
    GROUP BY state_name
    ORDER BY rice_production DESC NULLS LAST, state_name ASC NULLS FIRST
    LIMIT 7
)
