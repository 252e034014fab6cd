-- Rows and columns of the raw table.
SELECT
    (SELECT COUNT(*) FROM district_crop_raw) AS n_rows,
    (SELECT CAST(COUNT(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'district_crop_raw') AS n_columns
