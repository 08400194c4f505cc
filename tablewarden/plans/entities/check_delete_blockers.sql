WITH
-- include plans/entities/requested_deletes.sql
SELECT parent_table, parent_key, child.table_name AS child_table, count(*) AS n_rows
FROM published_rows child JOIN requested ON requested.table_name = parent_table AND requested.key_1 = parent_key
GROUP BY ALL
