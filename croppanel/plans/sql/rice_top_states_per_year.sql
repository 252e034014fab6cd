-- Per year, the states ranked up to 3 by total rice production; ties share ranks.
SELECT year, state_name, total_rice_production
FROM (
    SELECT
        year,
        state_name,
        CAST(SUM(rice_production) AS BIGINT) AS total_rice_production,
        RANK() OVER (PARTITION BY year ORDER BY CAST(SUM(rice_production) AS BIGINT) DESC NULLS LAST) AS rnk
    FROM district_crop_stats
    GROUP BY year, state_name
)
WHERE rnk <= 3
