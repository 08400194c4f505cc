-- Shared steps: the published rows that a change log asks to delete.
-- include plans/entities/published_rows.sql
,
requested AS (
    SELECT table_name, key_1 FROM published_rows
    INTERSECT
    (SELECT 'city', id::VARCHAR FROM city_changes WHERE op = 'delete'
     UNION
     SELECT 'country', code FROM country_changes WHERE op = 'delete')
)
