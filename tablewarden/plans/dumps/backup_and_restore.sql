WITH cities AS (SELECT * REPLACE (rpad(country_code, 3, ' ') AS country_code) FROM city),
countries AS (SELECT * REPLACE (rpad(code, 3, ' ') AS code, rpad(code2, 2, ' ') AS code2) FROM country),
languages AS (SELECT * REPLACE (rpad(country_code, 3, ' ') AS country_code) FROM country_language),
verdict AS (
    SELECT CASE
        WHEN EXISTS (FROM city WHERE length(rtrim(country_code, ' ')) > 3)
          OR EXISTS (FROM country_language WHERE length(rtrim(country_code, ' ')) > 3 OR NOT isfinite(percentage))
          OR EXISTS (FROM country WHERE length(rtrim(code, ' ')) > 3 OR length(rtrim(code2, ' ')) > 2
                                     OR NOT isfinite(surface_area) OR NOT isfinite(life_expectancy))
            THEN 'bad_line'
        WHEN EXISTS (FROM country WHERE continent NOT IN (
                'Africa', 'Antarctica', 'Asia', 'Europe', 'North America', 'Oceania', 'South America'))
            THEN 'bad_row'
        WHEN EXISTS (SELECT 1 FROM cities GROUP BY id HAVING count(*) > 1)
          OR EXISTS (SELECT 1 FROM countries GROUP BY code HAVING count(*) > 1)
          OR EXISTS (SELECT 1 FROM languages GROUP BY country_code, language HAVING count(*) > 1)
            THEN 'duplicate_key'
        WHEN EXISTS (FROM cities ANTI JOIN countries ON country_code = code)
          OR EXISTS (FROM languages ANTI JOIN countries ON country_code = code)
          OR EXISTS (FROM countries ANTI JOIN cities ON capital = id WHERE capital IS NOT NULL)
            THEN 'orphan'
        ELSE 'committed'
    END AS status
),
committed AS (FROM verdict WHERE status = 'committed')
SELECT 'city' AS table_name, id::VARCHAR AS key_1, '' AS key_2, * EXCLUDE (id) FROM committed, cities
UNION ALL BY NAME
SELECT 'country' AS table_name, code AS key_1, '' AS key_2, * EXCLUDE (code) FROM committed, countries
UNION ALL BY NAME
SELECT 'country_language' AS table_name, country_code AS key_1, language AS key_2, * EXCLUDE (language)
FROM committed, languages
UNION ALL BY NAME
SELECT '' AS table_name, '' AS key_1, '' AS key_2, status FROM verdict WHERE status <> 'committed'
