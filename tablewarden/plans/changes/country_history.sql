WITH events AS (
    SELECT code, (code2, name, continent, population::BIGINT) AS entity, NULL AS made_at, NULL AS change_id FROM country
    UNION
    SELECT code, (code2, name, continent, population), made_at, change_id
    FROM country_changes SEMI JOIN country USING (code)
    WHERE op = 'save' AND name IS NOT NULL AND length(rtrim(code, ' ')) <= 3 AND length(rtrim(code2, ' ')) <= 2
      AND population BETWEEN -2147483648 AND 2147483647
      AND continent IN ('Africa', 'Antarctica', 'Asia', 'Europe', 'North America', 'Oceania', 'South America')
),
versions AS (
    FROM events
    QUALIFY entity IS DISTINCT FROM lag(entity) OVER (PARTITION BY code ORDER BY made_at NULLS FIRST, change_id)
)
SELECT code, (row_number() OVER timeline)::INT AS version_no, entity[1] AS code2, entity[2] AS name,
       entity[3] AS continent, entity[4] AS population, made_at AS valid_from,
       lead(made_at) OVER timeline AS valid_to, change_id
FROM versions
WINDOW timeline AS (PARTITION BY code ORDER BY made_at NULLS FIRST, change_id)
