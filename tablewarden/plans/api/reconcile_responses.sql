WITH
-- include plans/api/response_records.sql
,
counts AS (
    SELECT response_id, count(item_no) AS n_records, count(item_no) - count(c.code) AS n_unknown,
           count(*) FILTER (r.code2 = c.code2 AND r.name = c.name AND r.continent = c.continent
                            AND r.population = c.population) AS n_equal,
           n_records - n_unknown - n_equal AS n_stale, count(r.code) - count(DISTINCT r.code) AS n_repeated,
           (SELECT count(*) FROM country) - count(DISTINCT c.code) AS n_missing
    FROM responses LEFT JOIN records r USING (response_id) LEFT JOIN country c ON c.code = r.code
    WHERE readable_body IS NOT NULL
    GROUP BY response_id
)
SELECT response_id, readable_body IS NOT NULL AS readable, counts.* EXCLUDE (response_id)
FROM responses LEFT JOIN counts USING (response_id)
