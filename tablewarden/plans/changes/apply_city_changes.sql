WITH
-- include plans/changes/valid_changes.sql
SELECT id, name, country_code, district, population, change_id AS last_change_id FROM last_changes WHERE op = 'save'
UNION ALL
SELECT *, NULL FROM city ANTI JOIN last_changes USING (id)
