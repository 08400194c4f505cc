WITH
-- include plans/changes/valid_changes.sql
SELECT id, name, country_code, district, population, false AS is_deleted, change_id AS last_change_id
FROM last_changes
WHERE op = 'save'
UNION ALL
SELECT id, NULL, NULL, NULL, NULL, true, change_id FROM last_changes WHERE op = 'delete'
UNION ALL
SELECT *, false, NULL FROM city ANTI JOIN last_changes USING (id)
