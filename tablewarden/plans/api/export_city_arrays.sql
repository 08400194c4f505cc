WITH paged AS (
    SELECT *, city AS entry, ((row_number() OVER (PARTITION BY country_code ORDER BY id) + 999) // 1000)::INT AS page_no
    FROM city
)
SELECT country_code, page_no, count(*)::INT AS n_cities, min(id) AS first_id, max(id) AS last_id,
       sum(population)::BIGINT AS total_population, to_json(list(entry ORDER BY id))::VARCHAR AS body
FROM paged
GROUP BY ALL
