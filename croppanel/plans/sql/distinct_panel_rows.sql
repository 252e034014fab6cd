-- Exact repeated rows removed.
SELECT DISTINCT * FROM district_crop_stats
