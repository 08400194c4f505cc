-- Shared step: the rows of all staged tables, with their keys and foreign keys as text.
staged_rows AS (
    SELECT 'city' AS table_name, row_id, load_id, id::VARCHAR AS key_1, NULL::VARCHAR AS key_2, id IS NULL AS null_key,
           id IS NULL OR name IS NULL OR country_code IS NULL OR district IS NULL OR population IS NULL AS has_null,
           false AS bad_continent, 'country_fk' AS foreign_key, 'country' AS parent_table, country_code AS parent_key
    FROM staged_city
    UNION ALL
    SELECT 'country', row_id, load_id, code, NULL, code IS NULL,
           code IS NULL OR name IS NULL OR continent IS NULL OR region IS NULL OR surface_area IS NULL
               OR population IS NULL OR local_name IS NULL OR government_form IS NULL OR code2 IS NULL,
           coalesce(continent NOT IN (
               'Africa', 'Antarctica', 'Asia', 'Europe', 'North America', 'Oceania', 'South America'), false),
           'country_capital_fkey', 'city', capital::VARCHAR
    FROM staged_country
    UNION ALL
    SELECT 'country_language', row_id, load_id, country_code, language, country_code IS NULL OR language IS NULL,
           country_code IS NULL OR language IS NULL OR is_official IS NULL OR percentage IS NULL,
           false, 'country_language_country_code_fkey', 'country', country_code
    FROM staged_language
),
orphans AS (
    FROM staged_rows child
    WHERE parent_key IS NOT NULL AND NOT EXISTS (
        FROM staged_rows parent
        WHERE parent.load_id = child.load_id AND parent.table_name = child.parent_table
          AND parent.key_1 = child.parent_key)
)
