-- Column positions, names and SQL type names of the raw table.
SELECT
    CAST(ordinal_position AS INTEGER) AS position,
    column_name AS "column",
    CASE data_type
        WHEN 'BIGINT' THEN 'bigint'
        WHEN 'INTEGER' THEN 'int'
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'DOUBLE' THEN 'double'
        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
        WHEN 'TIMESTAMP' THEN 'timestamp'
        ELSE lower(data_type)
    END AS type
FROM information_schema.columns
WHERE table_name = 'district_crop_raw'
