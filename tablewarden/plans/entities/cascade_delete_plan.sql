WITH RECURSIVE
-- include plans/entities/requested_deletes.sql
,
doomed AS (
    SELECT table_name, key_1, '' AS key_2, 0 AS depth FROM requested
    UNION ALL
    SELECT child.table_name, child.key_1, child.key_2, depth + 1
    FROM (FROM published_rows ANTI JOIN requested USING (table_name, key_1)) child
    JOIN doomed ON doomed.table_name = parent_table AND doomed.key_1 = parent_key
)
FROM doomed
