-- Mean rice and wheat yield per state, one row per state and crop.
WITH means AS (
    SELECT state_name, AVG(rice_yield) AS rice_yield, AVG(wheat_yield) AS wheat_yield
    FROM district_crop_stats
    WHERE state_name IS NOT NULL
    GROUP BY state_name
)
SELECT state_name, 'rice_yield' AS Crop, rice_yield AS Yield FROM means
UNION ALL
SELECT state_name, 'wheat_yield' AS Crop, wheat_yield AS Yield FROM means
