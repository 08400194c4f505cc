WITH
-- include plans/dumps/typed_lines.sql
SELECT dump_id, line_no, v[1] AS code, v[2] AS name, v[3] AS continent, v[4] AS region, v[5]::FLOAT AS surface_area,
       v[6]::SMALLINT AS indep_year, v[7]::INT AS population, v[8]::FLOAT AS life_expectancy,
       v[9]::DECIMAL(10, 2) AS gnp, v[10]::DECIMAL(10, 2) AS gnp_old, v[11] AS local_name, v[12] AS government_form,
       v[13] AS head_of_state, v[14]::BIGINT AS capital, v[15] AS code2,
       coalesce(array_to_string(misfits, ','), '') AS errors
FROM typed_lines
WHERE table_name = 'country' AND split_fault IS NULL
