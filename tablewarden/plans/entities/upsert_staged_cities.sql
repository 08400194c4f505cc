WITH winners AS (FROM staged_city WHERE id IS NOT NULL QUALIFY row_id = max(row_id) OVER (PARTITION BY id))
SELECT *, 'kept' AS action FROM city ANTI JOIN winners USING (id)
UNION ALL
SELECT w.id, w.name, w.country_code, w.district, w.population,
       CASE WHEN c.id IS NULL THEN 'inserted'
            WHEN w.name = c.name AND w.country_code = c.country_code AND w.district = c.district
                 AND w.population = c.population THEN 'unchanged'
            ELSE 'updated' END
FROM winners w LEFT JOIN city c ON c.id = w.id
