WITH sightings AS (
    SELECT id, load_id, row_id,
           min(row_id) OVER (PARTITION BY id, name, country_code, district, population) AS variant,
           min(row_id) OVER (PARTITION BY id) AS first_row_id
    FROM staged_city
    WHERE id IS NOT NULL
)
SELECT id, count(*) AS n_rows, count(DISTINCT variant) AS n_variants, count(DISTINCT load_id) AS n_loads, first_row_id,
       min(row_id) FILTER (variant <> first_row_id) AS conflict_row_id
FROM sightings
GROUP BY id, first_row_id
HAVING n_variants > 1
