WITH
-- include plans/dumps/typed_lines.sql
SELECT dump_id, line_no, table_name,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN first_null IS NOT NULL THEN 'not_null'
            WHEN bad_continent THEN 'continent' END AS reason,
       CASE reason WHEN 'type' THEN misfits[1] WHEN 'not_null' THEN first_null
                   WHEN 'continent' THEN 'continent' END AS column_name
FROM typed_lines
WHERE reason IS NOT NULL
