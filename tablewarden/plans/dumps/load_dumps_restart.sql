WITH
-- include plans/dumps/dump_status.sql
SELECT * EXCLUDE (line_no) FROM dumped_city JOIN valid_dumps USING (dump_id)
