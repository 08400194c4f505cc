WITH
-- include plans/dumps/typed_lines.sql
SELECT dump_id, line_no, v[1] AS country_code, v[2] AS language, v[3]::BOOLEAN AS is_official,
       v[4]::FLOAT AS percentage
FROM typed_lines
WHERE table_name = 'country_language' AND fault IS NULL
