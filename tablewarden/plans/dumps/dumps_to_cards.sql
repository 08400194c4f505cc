WITH
-- include plans/dumps/dump_status.sql
SELECT dump_id, v[1] AS code, 'http://flags.example/' || v[15] || '/flat/64.png' AS flag_url, v[2] AS title,
       v[3] AS subtitle, v[7] || ' habs' AS population_label,
       count(*) OVER (PARTITION BY dump_id) || ' pays' AS count_label
FROM typed_lines JOIN valid_dumps USING (dump_id)
WHERE table_name = 'country'
