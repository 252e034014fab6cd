-- Area and production of rice, wheat and maize for every row, in long form.
SELECT dist_code, year, 'rice' AS crop, rice_area AS area, rice_production AS production FROM district_crop_stats
UNION ALL
SELECT dist_code, year, 'wheat' AS crop, wheat_area AS area, wheat_production AS production FROM district_crop_stats
UNION ALL
SELECT dist_code, year, 'maize' AS crop, maize_area AS area, maize_production AS production FROM district_crop_stats
