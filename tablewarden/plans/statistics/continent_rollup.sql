WITH facts AS (
    SELECT continent, region, population,
           (SELECT count(*) FROM city WHERE country_code = code) AS n_cities,
           (SELECT sum(city.population) FROM city WHERE country_code = code) AS city_population,
           (SELECT list(language) FROM country_language WHERE country_code = code) AS languages
    FROM country
)
SELECT CASE grouping(f.continent, f.region) WHEN 0 THEN 'region' WHEN 1 THEN 'continent' ELSE 'all' END AS level,
       coalesce(f.continent, '') AS continent, coalesce(f.region, '') AS region, count(*) AS n_countries,
       coalesce(sum(population), 0)::BIGINT AS population, coalesce(sum(n_cities), 0)::BIGINT AS n_cities,
       coalesce(sum(city_population), 0)::BIGINT AS city_population,
       coalesce(list_unique(flatten(list(languages))), 0)::BIGINT AS n_languages
FROM facts f
GROUP BY ROLLUP (f.continent, f.region)
