-- Years with at least one reported groundnut production value.
SELECT DISTINCT year FROM district_crop_stats WHERE groundnut_production IS NOT NULL
