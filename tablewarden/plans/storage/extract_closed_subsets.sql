WITH RECURSIVE
-- include plans/entities/published_rows.sql
,
walks AS (
    SELECT continent, r.*, [[table_name, key_1]] AS path
    FROM published_rows r JOIN country ON code = if(table_name = 'country', key_1, parent_key)
    UNION ALL
    SELECT continent, parent.*, list_append(path, [parent.table_name, parent.key_1])
    FROM walks JOIN published_rows parent ON parent.table_name = walks.parent_table AND parent.key_1 = walks.parent_key
    WHERE NOT list_contains(path, [parent.table_name, parent.key_1])
)
SELECT continent, table_name, key_1, key_2, (min(len(path)) - 1)::INT AS depth FROM walks GROUP BY ALL
