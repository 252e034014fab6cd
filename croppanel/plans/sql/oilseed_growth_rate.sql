-- States with the highest percentage growth of summed oilseed production over five years,
-- rounded half away from zero to 2 decimals in exact integer arithmetic.
WITH bounds AS (
    SELECT MAX(year) AS latest, MAX(year) - 5 AS past FROM district_crop_stats
),
groups AS (
    SELECT
        s.state_name,
        CAST(SUM(CASE WHEN s.year = b.latest THEN s.oilseeds_production END) AS BIGINT) AS latest_production,
        CAST(SUM(CASE WHEN s.year = b.past THEN s.oilseeds_production END) AS BIGINT) AS past_production,
        COUNT(DISTINCT s.year) AS years
    FROM district_crop_stats s, bounds b
    WHERE s.year = b.latest OR s.year = b.past
    GROUP BY s.state_name
),
rated AS (
    SELECT
        state_name,
        latest_production,
        past_production,
        CASE WHEN past_production <> 0 THEN
            CAST(SIGN((latest_production - past_production) * 100) * SIGN(past_production)
                 * ((2 * ABS(CAST(latest_production - past_production AS HUGEINT) * 100) * 100 + ABS(past_production))
                    // (2 * ABS(past_production))) AS DOUBLE) / 100
        END AS growth_rate_percentage
    FROM groups
    WHERE years = 2
)
SELECT state_name, latest_production, past_production, growth_rate_percentage
FROM rated
ORDER BY growth_rate_percentage DESC NULLS LAST, state_name ASC NULLS FIRST
LIMIT 10
