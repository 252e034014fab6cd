-- Rows minus distinct rows over every column.
SELECT
    (SELECT COUNT(*) FROM district_crop_raw)
    - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM district_crop_raw)) AS duplicate_rows
