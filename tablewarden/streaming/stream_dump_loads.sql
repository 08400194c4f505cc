WITH
-- include plans/dumps/dump_status.sql
SELECT id, name, country_code, district, population, dump_id, count(*) OVER (PARTITION BY id) AS n_dumps
FROM dumped_city JOIN valid_dumps USING (dump_id)
QUALIFY dump_id = max(dump_id) OVER (PARTITION BY id)
