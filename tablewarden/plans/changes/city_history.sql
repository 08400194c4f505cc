WITH
-- include plans/changes/replayed_changes.sql
,
events AS (
    SELECT id, name, country_code, district, population, made_at, change_id, op = 'save' AS opens
    FROM replayed
    WHERE outcome IN ('inserted', 'updated', 'deleted')
    UNION ALL
    SELECT *, NULL, NULL, true FROM city
)
SELECT id, (count(*) FILTER (opens) OVER timeline)::INT AS version_no, name, country_code, district, population,
       made_at AS valid_from, lead(made_at) OVER timeline AS valid_to, change_id
FROM events
WINDOW timeline AS (PARTITION BY id ORDER BY made_at NULLS FIRST, change_id)
QUALIFY opens
