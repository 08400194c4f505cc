WITH
-- include plans/changes/valid_changes.sql
,
decided AS (
    SELECT l.*, v.* EXCLUDE (id)
    FROM (SELECT DISTINCT * FROM city_lookups WHERE id IS NOT NULL) l
    LEFT JOIN valid_changes v ON v.id = l.id AND made_at <= asked_at
    QUALIFY row_number() OVER (PARTITION BY request_id, asked_at, l.id ORDER BY made_at DESC, change_id DESC) = 1
)
SELECT request_id, asked_at, id, true AS found, name, country_code, district, population FROM decided WHERE op = 'save'
UNION ALL
SELECT request_id, asked_at, id, false, NULL, NULL, NULL, NULL FROM decided WHERE op = 'delete'
UNION ALL
SELECT request_id, asked_at, decided.id, city.id IS NOT NULL, city.* EXCLUDE (id)
FROM decided LEFT JOIN city ON city.id = decided.id
WHERE op IS NULL
