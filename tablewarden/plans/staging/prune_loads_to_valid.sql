WITH RECURSIVE
-- include plans/staging/staged_rows.sql
,
passed AS (
    FROM staged_rows
    WHERE NOT has_null AND NOT bad_continent
    QUALIFY row_id = min(row_id) OVER (PARTITION BY table_name, load_id, key_1, key_2)
),
removed AS (
    SELECT table_name, row_id, load_id, key_1, 1 AS step
    FROM passed child
    WHERE parent_key IS NOT NULL AND NOT EXISTS (
        FROM passed parent
        WHERE parent.load_id = child.load_id AND parent.table_name = child.parent_table
          AND parent.key_1 = child.parent_key)
    UNION ALL
    SELECT child.table_name, child.row_id, child.load_id, child.key_1, step + 1
    FROM passed child
    JOIN removed parent
      ON parent.load_id = child.load_id AND parent.table_name = child.parent_table AND parent.key_1 = child.parent_key
)
SELECT table_name, row_id, s.load_id,
       CASE WHEN s.has_null OR s.bad_continent THEN 'bad_row'
            WHEN passed.load_id IS NULL THEN 'duplicate'
            WHEN step IS NOT NULL THEN 'orphan'
            ELSE 'kept' END AS verdict,
       if(passed.load_id IS NULL, 0, step) AS removed_in_round
FROM staged_rows s LEFT JOIN passed USING (table_name, row_id) LEFT JOIN removed USING (table_name, row_id)
