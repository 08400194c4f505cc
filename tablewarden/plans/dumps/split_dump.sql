WITH
-- include plans/dumps/routed_lines.sql
SELECT dump_id, line_no, table_name, array_to_string(header_columns, ',') AS column_names, text AS line
FROM data_lines
