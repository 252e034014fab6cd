-- Per file: header count, panel columns missing and normalized names that collide.
WITH norm AS (
    SELECT source_file, replace(lower(regexp_replace(regexp_replace(header, '(?s)[ \t\n\x0B\f\r]*\(.*\)', ''), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')), ' ', '_') AS normalized
    FROM source_headers
),
counted AS (
    SELECT source_file, normalized, COUNT(*) AS n
    FROM norm
    GROUP BY source_file, normalized
),
per_file AS (
    SELECT
        source_file,
        CAST(SUM(n) AS INTEGER) AS n_headers,
        list(normalized) AS names,
        COALESCE(list_sort(list(normalized) FILTER (WHERE n > 1)), []) AS colliding
    FROM counted
    GROUP BY source_file
)
SELECT
    source_file,
    n_headers,
    list_sort(list_filter(['dist_code', 'year', 'state_name', 'dist_name', 'rice_area', 'rice_production', 'rice_yield', 'wheat_area', 'wheat_production', 'wheat_yield', 'kharif_sorghum_area', 'kharif_sorghum_production', 'kharif_sorghum_yield', 'rabi_sorghum_area', 'rabi_sorghum_production', 'rabi_sorghum_yield', 'sorghum_area', 'sorghum_production', 'sorghum_yield', 'pearl_millet_area', 'pearl_millet_production', 'pearl_millet_yield', 'maize_area', 'maize_production', 'maize_yield', 'finger_millet_area', 'finger_millet_production', 'finger_millet_yield', 'groundnut_area', 'groundnut_production', 'groundnut_yield', 'sunflower_area', 'sunflower_production', 'sunflower_yield', 'soyabean_area', 'soyabean_production', 'soyabean_yield', 'oilseeds_area', 'oilseeds_production', 'oilseeds_yield', 'sugarcane_area', 'sugarcane_production', 'sugarcane_yield', 'cotton_area', 'cotton_production', 'cotton_yield'], lambda x: NOT list_contains(names, x))) AS missing,
    colliding,
    len(list_filter(['dist_code', 'year', 'state_name', 'dist_name', 'rice_area', 'rice_production', 'rice_yield', 'wheat_area', 'wheat_production', 'wheat_yield', 'kharif_sorghum_area', 'kharif_sorghum_production', 'kharif_sorghum_yield', 'rabi_sorghum_area', 'rabi_sorghum_production', 'rabi_sorghum_yield', 'sorghum_area', 'sorghum_production', 'sorghum_yield', 'pearl_millet_area', 'pearl_millet_production', 'pearl_millet_yield', 'maize_area', 'maize_production', 'maize_yield', 'finger_millet_area', 'finger_millet_production', 'finger_millet_yield', 'groundnut_area', 'groundnut_production', 'groundnut_yield', 'sunflower_area', 'sunflower_production', 'sunflower_yield', 'soyabean_area', 'soyabean_production', 'soyabean_yield', 'oilseeds_area', 'oilseeds_production', 'oilseeds_yield', 'sugarcane_area', 'sugarcane_production', 'sugarcane_yield', 'cotton_area', 'cotton_production', 'cotton_yield'], lambda x: NOT list_contains(names, x))) = 0 AND len(colliding) = 0 AS valid
FROM per_file
