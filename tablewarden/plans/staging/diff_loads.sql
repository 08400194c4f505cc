WITH kept AS (
    FROM staged_city WHERE id IS NOT NULL QUALIFY row_id = max(row_id) OVER (PARTITION BY load_id, id)
),
compared AS (
    SELECT load_id, c.id IS NOT NULL AS known, known AND k.name IS DISTINCT FROM c.name AS renamed,
           known AND (k.country_code IS DISTINCT FROM c.country_code
                      OR k.district IS DISTINCT FROM c.district) AS moved,
           known AND k.population IS DISTINCT FROM c.population AS recounted, renamed OR moved OR recounted AS changed
    FROM kept k LEFT JOIN city c ON c.id = k.id
),
left_out AS (
    SELECT load_id, id FROM (SELECT DISTINCT load_id, country_code FROM kept) JOIN city USING (country_code)
    EXCEPT
    SELECT load_id, id FROM kept
),
loads AS (SELECT load_id, count(*) - count(id) AS n_no_key FROM staged_city GROUP BY load_id)
SELECT load_id, n_no_key, count(*) FILTER (NOT known) AS n_new, count(*) FILTER (known AND NOT changed) AS n_same,
       count(*) FILTER (changed) AS n_changed, count(*) FILTER (renamed) AS n_renamed,
       count(*) FILTER (moved) AS n_moved, count(*) FILTER (recounted) AS n_recounted,
       (SELECT count(*) FROM left_out WHERE left_out.load_id = loads.load_id) AS n_left_out
FROM loads LEFT JOIN compared USING (load_id)
GROUP BY load_id, n_no_key
