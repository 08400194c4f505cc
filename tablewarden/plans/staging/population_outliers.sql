WITH medians AS (
    SELECT country_code, list(population ORDER BY population)[(count(*) + 1) // 2] AS median_population
    FROM city
    GROUP BY country_code
)
SELECT row_id, load_id, country_code, population, median_population,
       CASE WHEN population > 100 * median_population::BIGINT THEN 'high'
            WHEN 100 * population::BIGINT < median_population THEN 'low' END AS direction
FROM staged_city JOIN medians USING (country_code)
WHERE direction IS NOT NULL
