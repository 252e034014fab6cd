-- Mean rice and wheat yield per state.
SELECT state_name, AVG(rice_yield) AS rice_yield, AVG(wheat_yield) AS wheat_yield
FROM district_crop_stats
WHERE state_name IS NOT NULL
GROUP BY state_name
