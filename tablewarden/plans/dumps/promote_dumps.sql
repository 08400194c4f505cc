WITH
-- include plans/dumps/served_rows.sql
SELECT 'city' AS table_name, id::VARCHAR AS key_1, '' AS key_2, * EXCLUDE (id) FROM served_city
UNION ALL BY NAME
SELECT 'country' AS table_name, code AS key_1, '' AS key_2, * EXCLUDE (code) FROM served_country
UNION ALL BY NAME
SELECT 'country_language' AS table_name, country_code AS key_1, language AS key_2, * EXCLUDE (language)
FROM served_language
