-- The five largest (year, state) totals of cotton production.
SELECT year, state_name, total_cotton_production, state_name AS states
FROM (
    SELECT year, state_name, CAST(SUM(cotton_production) AS BIGINT) AS total_cotton_production
    FROM district_crop_stats
    GROUP BY year, state_name
)
ORDER BY total_cotton_production DESC NULLS LAST, year ASC NULLS FIRST, state_name ASC NULLS FIRST
LIMIT 5
