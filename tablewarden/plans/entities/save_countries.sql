WITH saves AS (
    FROM country_changes
    WHERE op = 'save' AND code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY made_at DESC, change_id DESC) = 1
),
merged AS (
    SELECT *, 'kept' AS action FROM country ANTI JOIN saves USING (code)
    UNION ALL
    SELECT c.* REPLACE (s.code AS code, s.code2 AS code2, s.name AS name, s.continent AS continent,
                        s.population AS population),
           if(c.code IS NULL, 'inserted', 'updated')
    FROM saves s LEFT JOIN country c ON c.code = s.code
)
SELECT *, coalesce(
    action <> 'inserted' AND name IS NOT NULL AND population BETWEEN -2147483648 AND 2147483647
    AND continent IN ('Africa', 'Antarctica', 'Asia', 'Europe', 'North America', 'Oceania', 'South America')
    AND length(rtrim(code2, ' ')) <= 2, false) AS is_valid
FROM merged
