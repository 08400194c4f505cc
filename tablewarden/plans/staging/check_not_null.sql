WITH cells AS (
    SELECT 'city' AS table_name, row_id, load_id,
           unnest(['id', 'name', 'country_code', 'district', 'population']) AS column_name,
           unnest([id IS NULL, name IS NULL, country_code IS NULL, district IS NULL, population IS NULL]) AS is_null
    FROM staged_city
    UNION ALL
    SELECT 'country', row_id, load_id,
           unnest(['code', 'name', 'continent', 'region', 'surface_area', 'population', 'local_name',
                   'government_form', 'code2']),
           unnest([code IS NULL, name IS NULL, continent IS NULL, region IS NULL, surface_area IS NULL,
                   population IS NULL, local_name IS NULL, government_form IS NULL, code2 IS NULL])
    FROM staged_country
    UNION ALL
    SELECT 'country_language', row_id, load_id, unnest(['country_code', 'language', 'is_official', 'percentage']),
           unnest([country_code IS NULL, language IS NULL, is_official IS NULL, percentage IS NULL])
    FROM staged_language
),
required(table_name, column_name) AS (
    SELECT 'city', unnest(['id', 'name', 'country_code', 'district', 'population'])
    UNION ALL
    SELECT 'country', unnest(['code', 'name', 'continent', 'region', 'surface_area', 'population', 'local_name',
                              'government_form', 'code2'])
    UNION ALL
    SELECT 'country_language', unnest(['country_code', 'language', 'is_official', 'percentage'])
)
SELECT table_name, column_name, count(row_id) AS violations, count(DISTINCT load_id) AS n_loads,
       min(row_id) AS first_row_id
FROM required LEFT JOIN (FROM cells WHERE is_null) USING (table_name, column_name)
GROUP BY ALL
