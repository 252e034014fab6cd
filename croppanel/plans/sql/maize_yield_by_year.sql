-- Mean maize yield of the ten latest years, rounded half away from zero to 4 decimals.
SELECT year, CASE WHEN COUNT(maize_yield) > 0 THEN CAST(SIGN(SUM(maize_yield)) * ((2 * ABS(CAST(SUM(maize_yield) AS HUGEINT)) * 10000 + COUNT(maize_yield)) // (2 * COUNT(maize_yield))) AS DOUBLE) / 10000 END AS avg_maize_yield
FROM district_crop_stats
GROUP BY year
ORDER BY year DESC NULLS LAST
LIMIT 10
