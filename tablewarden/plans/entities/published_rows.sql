-- Shared step: the rows of all published tables, with their keys and foreign keys as text.
published_rows AS (
    SELECT 'city' AS table_name, id::VARCHAR AS key_1, '' AS key_2, 'country' AS parent_table,
           country_code AS parent_key
    FROM city
    UNION ALL
    SELECT 'country', code, '', 'city', capital::VARCHAR FROM country
    UNION ALL
    SELECT 'country_language', country_code, language, 'country', country_code FROM country_language
)
