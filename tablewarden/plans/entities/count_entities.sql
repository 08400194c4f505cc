SELECT 'country' AS table_name, count(*) AS n, count(*) || ' pays' AS label FROM country
UNION ALL
SELECT 'city', count(*), count(*) || ' villes' FROM city
UNION ALL
SELECT 'country_language', count(*), count(*) || ' langues' FROM country_language
