SELECT language, count(*) AS n_countries, count(*) FILTER (is_official) AS n_official,
       sum(if(isfinite(percentage), population * percentage::DOUBLE / 100, 0)) AS speakers,
       sum(if(is_official, population, 0))::BIGINT AS official_population
FROM country_language JOIN country ON code = country_code
GROUP BY language
