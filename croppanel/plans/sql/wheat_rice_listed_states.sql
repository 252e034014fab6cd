-- Yearly wheat and rice totals of five named states.
SELECT
    year,
    state_name,
    CAST(SUM(wheat_production) AS BIGINT) AS total_wheat_production,
    CAST(SUM(rice_production) AS BIGINT) AS total_rice_production
FROM district_crop_stats
WHERE state_name IN ('Punjab', 'Uttar Pradesh', 'Haryana', 'Madhya Pradesh', 'Bihar')
GROUP BY year, state_name
