-- Shared steps: per table and key, the typed row of the valid dump with the highest id.
-- include plans/dumps/dump_status.sql
,
winning_lines AS (
    SELECT dump_id, table_name, v
    FROM typed_lines JOIN valid_dumps USING (dump_id)
    QUALIFY dump_id = max(dump_id) OVER (PARTITION BY table_name, if(table_name = 'country_language', v[1:2], v[1:1]))
),
served_city AS (
    SELECT dump_id, try_cast(v[1] AS BIGINT) AS id, v[2] AS name, v[3] AS country_code, v[4] AS district,
           try_cast(v[5] AS INT) AS population
    FROM winning_lines
    WHERE table_name = 'city'
),
served_country AS (
    SELECT dump_id, v[1] AS code, v[2] AS name, v[3] AS continent, v[4] AS region,
           try_cast(v[5] AS FLOAT) AS surface_area, try_cast(v[6] AS SMALLINT) AS indep_year,
           try_cast(v[7] AS INT) AS population, try_cast(v[8] AS FLOAT) AS life_expectancy,
           try_cast(v[9] AS DECIMAL(10, 2)) AS gnp, try_cast(v[10] AS DECIMAL(10, 2)) AS gnp_old, v[11] AS local_name,
           v[12] AS government_form, v[13] AS head_of_state, try_cast(v[14] AS BIGINT) AS capital, v[15] AS code2
    FROM winning_lines
    WHERE table_name = 'country'
),
served_language AS (
    SELECT dump_id, v[1] AS country_code, v[2] AS language, lower(v[3]) IN ('t', 'true') AS is_official,
           try_cast(v[4] AS FLOAT) AS percentage
    FROM winning_lines
    WHERE table_name = 'country_language'
)
