-- Shared steps: each change with the row that it met, and its outcome.
-- include plans/changes/valid_changes.sql
,
preceded AS (
    SELECT c.change_id, last(earlier.change_id ORDER BY earlier.made_at, earlier.change_id) AS previous_id
    FROM changes c
    JOIN valid_changes earlier
      ON earlier.id = c.id AND (earlier.made_at, earlier.change_id) < (c.made_at, c.change_id)
    GROUP BY c.change_id
),
met AS (
    SELECT p.change_id, name, country_code, district, population
    FROM preceded p JOIN valid_changes v ON v.change_id = previous_id AND op = 'save'
    UNION ALL
    SELECT change_id, city.* EXCLUDE (id) FROM changes ANTI JOIN preceded USING (change_id) JOIN city USING (id)
),
replayed AS (
    SELECT c.*, met.population AS population_before,
           CASE WHEN op NOT IN ('save', 'delete') THEN 'unknown_op'
                WHEN id IS NULL THEN 'no_key'
                WHEN op = 'delete' THEN
                    CASE WHEN NOT is_valid THEN 'blocked' WHEN met.name IS NULL THEN 'unknown_id' ELSE 'deleted' END
                WHEN c.name IS NULL OR c.country_code IS NULL OR c.district IS NULL OR c.population IS NULL
                    THEN 'null_value'
                WHEN NOT is_valid THEN 'unknown_country'
                WHEN met.name IS NULL THEN 'inserted'
                WHEN c.name = met.name AND c.country_code = met.country_code AND c.district = met.district
                     AND c.population = met.population THEN 'unchanged'
                ELSE 'updated' END AS outcome
    FROM changes c LEFT JOIN met USING (change_id)
)
