WITH
-- include plans/changes/valid_changes.sql
,
days AS (SELECT DISTINCT made_at::DATE AS as_of_date FROM valid_changes),
events AS (
    SELECT id, op, country_code, population, made_at, change_id FROM valid_changes
    UNION ALL
    SELECT id, 'save', country_code, population, TIMESTAMP '-infinity', NULL FROM city
),
daily_tables AS (
    SELECT as_of_date, country_code AS code, population
    FROM days JOIN events ON made_at::DATE <= as_of_date
    QUALIFY row_number() OVER (PARTITION BY as_of_date, id ORDER BY made_at DESC, change_id DESC) = 1 AND op = 'save'
)
SELECT as_of_date, code, count(population) AS n_cities, coalesce(sum(population), 0)::BIGINT AS city_population
FROM (SELECT as_of_date, code FROM days, country) LEFT JOIN daily_tables USING (as_of_date, code)
GROUP BY ALL
