-- Districts whose wheat yield rose most between the latest year and five years before.
WITH bounds AS (
    SELECT MAX(year) AS latest, MAX(year) - 5 AS past FROM district_crop_stats
),
groups AS (
    SELECT
        s.dist_code,
        s.dist_name,
        MAX(CASE WHEN s.year = b.latest THEN s.wheat_yield END) AS latest_year_wheat_yield,
        MAX(CASE WHEN s.year = b.past THEN s.wheat_yield END) AS past_year_wheat_yield,
        COUNT(DISTINCT s.year) AS years
    FROM district_crop_stats s, bounds b
    WHERE s.year = b.latest OR s.year = b.past
    GROUP BY s.dist_code, s.dist_name
)
SELECT
    dist_code,
    dist_name,
    CAST(latest_year_wheat_yield AS INTEGER) AS latest_year_wheat_yield,
    CAST(past_year_wheat_yield AS INTEGER) AS past_year_wheat_yield,
    CAST(latest_year_wheat_yield - past_year_wheat_yield AS INTEGER) AS wheat_yield_increase,
    CAST((SELECT latest FROM bounds) AS INTEGER) AS latest_year,
    CAST((SELECT past FROM bounds) AS INTEGER) AS past_year
FROM groups
WHERE years = 2
ORDER BY wheat_yield_increase DESC NULLS LAST, dist_code ASC NULLS FIRST, dist_name ASC NULLS FIRST
LIMIT 5
