SELECT row_id, load_id, code, n_cities, city_population, city_population > population AS cities_exceed_country,
       n_official, percentage_total,
       CASE WHEN capital IS NULL THEN 'none'
            WHEN list_contains(city_ids, capital) THEN 'home'
            WHEN EXISTS (FROM staged_city c WHERE c.load_id = k.load_id AND c.id = k.capital) THEN 'abroad'
            ELSE 'missing' END AS capital_status
FROM staged_country k,
     LATERAL (SELECT count(*) AS n_cities, coalesce(sum(c.population), 0)::BIGINT AS city_population,
                     list(id) AS city_ids
              FROM staged_city c WHERE c.load_id = k.load_id AND c.country_code = k.code),
     LATERAL (SELECT count(*) FILTER (is_official) AS n_official,
                     coalesce(sum(percentage::DOUBLE) FILTER (isfinite(percentage)), 0) AS percentage_total
              FROM staged_language l WHERE l.load_id = k.load_id AND l.country_code = k.code)
