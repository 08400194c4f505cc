WITH
-- include plans/dumps/typed_lines.sql
,
keyed AS (
    SELECT dump_id, line_no, table_name, if(table_name = 'country_language', v[1] || ',' || v[2], v[1]) AS own_key,
           if(table_name = 'country', 'city', 'country') AS parent_table,
           CASE table_name WHEN 'city' THEN v[3] WHEN 'country' THEN v[14] ELSE v[1] END AS parent_key, fault
    FROM typed_lines
)
SELECT dump_id, line_no, table_name, table_name || '_pkey' AS rule_name, own_key AS key_value,
       min(line_no) OVER (PARTITION BY dump_id, table_name, own_key) AS first_line_no
FROM keyed
WHERE fault IS NULL AND own_key IS NOT NULL
QUALIFY line_no > first_line_no
UNION ALL
SELECT dump_id, line_no, table_name,
       CASE table_name WHEN 'city' THEN 'country_fk' WHEN 'country' THEN 'country_capital_fkey'
                       ELSE 'country_language_country_code_fkey' END,
       parent_key, NULL
FROM keyed child
WHERE fault IS NULL AND parent_key IS NOT NULL AND NOT EXISTS (
    FROM keyed parent
    WHERE parent.dump_id = child.dump_id AND parent.table_name = child.parent_table
      AND parent.own_key = child.parent_key)
