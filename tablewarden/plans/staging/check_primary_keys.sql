WITH
-- include plans/staging/staged_rows.sql
SELECT table_name, min(row_id) AS first_row_id, load_id, key_1, key_2, count(*) AS n_rows,
       if(null_key, 'null_key', 'duplicate') AS problem
FROM staged_rows
GROUP BY table_name, load_id, key_1, key_2, null_key
HAVING null_key OR n_rows > 1
