WITH
-- include plans/dumps/typed_lines.sql
FROM dumped_city
