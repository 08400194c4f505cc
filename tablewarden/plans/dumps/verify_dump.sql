WITH foreseen(table_name, is_faulty, is_padded) AS (
    SELECT 'city', length(rtrim(country_code, ' ')) > 3, length(country_code) <> 3 FROM city
    UNION ALL
    SELECT 'country',
           length(rtrim(code, ' ')) > 3 OR length(rtrim(code2, ' ')) > 2 OR NOT isfinite(surface_area)
               OR NOT isfinite(life_expectancy),
           length(code) <> 3 OR length(code2) <> 2
    FROM country
    UNION ALL
    SELECT 'country_language', length(rtrim(country_code, ' ')) > 3 OR NOT isfinite(percentage),
           length(country_code) <> 3
    FROM country_language
    UNION ALL
    SELECT unnest(['city', 'country', 'country_language']), NULL, NULL
)
SELECT table_name, count(is_padded) AS n_rows, count(*) FILTER (is_faulty) AS n_faulty,
       count(*) FILTER (is_faulty OR is_padded) AS n_lost
FROM foreseen
GROUP BY table_name
