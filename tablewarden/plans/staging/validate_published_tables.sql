SELECT 'city_not_null' AS rule_name, count(*) AS violations FROM city
WHERE id IS NULL OR name IS NULL OR country_code IS NULL OR district IS NULL OR population IS NULL
UNION ALL
SELECT 'country_not_null', count(*) FROM country
WHERE code IS NULL OR name IS NULL OR continent IS NULL OR region IS NULL OR surface_area IS NULL
   OR population IS NULL OR local_name IS NULL OR government_form IS NULL OR code2 IS NULL
UNION ALL
SELECT 'country_language_not_null', count(*) FROM country_language
WHERE country_code IS NULL OR language IS NULL OR is_official IS NULL OR percentage IS NULL
UNION ALL
SELECT 'country_continent_check', count(*) FROM country
WHERE continent NOT IN ('Africa', 'Antarctica', 'Asia', 'Europe', 'North America', 'Oceania', 'South America')
UNION ALL
SELECT 'city_pkey', count(*) FROM (FROM city QUALIFY id IS NULL OR count(*) OVER (PARTITION BY id) > 1)
UNION ALL
SELECT 'country_pkey', count(*) FROM (FROM country QUALIFY code IS NULL OR count(*) OVER (PARTITION BY code) > 1)
UNION ALL
SELECT 'country_language_pkey', count(*)
FROM (FROM country_language QUALIFY country_code IS NULL OR language IS NULL
                                 OR count(*) OVER (PARTITION BY country_code, language) > 1)
UNION ALL
SELECT 'country_fk', count(country_code) FROM city ANTI JOIN country ON code = country_code
UNION ALL
SELECT 'country_capital_fkey', count(capital) FROM country ANTI JOIN city ON id = capital
UNION ALL
SELECT 'country_language_country_code_fkey', count(country_code)
FROM country_language ANTI JOIN country ON code = country_code
