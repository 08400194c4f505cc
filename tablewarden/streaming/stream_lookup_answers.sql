SELECT DISTINCT request_id, l.id, city.id IS NOT NULL AS found, city.name AS city_name, city.population,
       country.name AS country_name, continent
FROM city_lookups l LEFT JOIN city ON city.id = l.id LEFT JOIN country ON code = country_code
WHERE l.id IS NOT NULL
