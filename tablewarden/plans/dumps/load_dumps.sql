WITH
-- include plans/dumps/dump_status.sql
SELECT dump_id, status,
       count(*) FILTER (status = 'committed' AND table_name = 'city') AS n_city,
       count(*) FILTER (status = 'committed' AND table_name = 'country') AS n_country,
       count(*) FILTER (status = 'committed' AND table_name = 'country_language') AS n_language
FROM dump_status LEFT JOIN data_lines USING (dump_id)
GROUP BY ALL
