-- Shared steps: the data lines of the three tables, cell by cell and then as typed rows with their faults.
-- include plans/dumps/routed_lines.sql
,
declared(table_name, place, column_name, kind, required) AS (VALUES
    ('city', 1, 'id', 'bigint', true), ('city', 2, 'name', 'text', true), ('city', 3, 'country_code', 'char3', true),
    ('city', 4, 'district', 'text', true), ('city', 5, 'population', 'int', true),
    ('country', 1, 'code', 'char3', true), ('country', 2, 'name', 'text', true),
    ('country', 3, 'continent', 'text', true), ('country', 4, 'region', 'text', true),
    ('country', 5, 'surface_area', 'float', true), ('country', 6, 'indep_year', 'smallint', false),
    ('country', 7, 'population', 'int', true), ('country', 8, 'life_expectancy', 'float', false),
    ('country', 9, 'gnp', 'decimal', false), ('country', 10, 'gnp_old', 'decimal', false),
    ('country', 11, 'local_name', 'text', true), ('country', 12, 'government_form', 'text', true),
    ('country', 13, 'head_of_state', 'text', false), ('country', 14, 'capital', 'bigint', false),
    ('country', 15, 'code2', 'char2', true),
    ('country_language', 1, 'country_code', 'char3', true), ('country_language', 2, 'language', 'text', true),
    ('country_language', 3, 'is_official', 'boolean', true), ('country_language', 4, 'percentage', 'float', true)
),
split_lines AS (
    SELECT *, string_split(text, chr(9)) AS fields,
           CASE WHEN text IS NULL THEN 'encoding'
                WHEN len(fields) <> len(header_columns) THEN 'field_count'
                WHEN NOT list_bool_and(list_transform(
                    fields, lambda field: regexp_full_match(field, '\\N|([^\\]|\\[\\tnrbfv])*'))) THEN 'escape'
           END AS split_fault
    FROM data_lines
    WHERE table_name IN (SELECT table_name FROM declared)
),
cell_texts AS (
    SELECT dump_id, line_no, declared.*, nullif(fields[list_position(header_columns, column_name)], '\N') AS field,
           if(contains(field, '\'),
              array_to_string(list_transform(
                  regexp_extract_all(field, '\\.|[^\\]+'),
                  lambda piece: if(piece[1] = '\',
                                   translate(piece[2], 'tnrbfv',
                                             chr(9) || chr(10) || chr(13) || chr(8) || chr(12) || chr(11)),
                                   piece)), ''),
              field) AS text
    FROM split_lines JOIN declared USING (table_name)
    WHERE split_fault IS NULL
),
cells AS (
    SELECT *, trim(text, ' ') AS bare,
           if(regexp_full_match(bare, '[+-]?[0-9]+'), bare, NULL) AS whole,
           if(regexp_full_match(bare, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?'), bare, NULL) AS number,
           CASE kind
               WHEN 'text' THEN text
               WHEN 'char2' THEN if(length(rtrim(text, ' ')) <= 2, rpad(text, 2, ' '), NULL)
               WHEN 'char3' THEN if(length(rtrim(text, ' ')) <= 3, rpad(text, 3, ' '), NULL)
               WHEN 'smallint' THEN try_cast(whole AS SMALLINT)::VARCHAR
               WHEN 'int' THEN try_cast(whole AS INT)::VARCHAR
               WHEN 'bigint' THEN try_cast(whole AS BIGINT)::VARCHAR
               WHEN 'float' THEN if(isfinite(try_cast(number AS FLOAT)), number, NULL)
               WHEN 'decimal' THEN try_cast(number AS DECIMAL(10, 2))::VARCHAR
               WHEN 'boolean' THEN if(lower(bare) IN ('t', 'true', 'f', 'false'), bare, NULL)
           END AS value
    FROM cell_texts
),
line_values AS (
    SELECT dump_id, line_no, list(value ORDER BY place) AS v,
           list(column_name ORDER BY place) FILTER (text IS NOT NULL AND value IS NULL) AS misfits,
           arg_min(column_name, place) FILTER (required AND value IS NULL) AS first_null,
           bool_or(column_name = 'continent' AND value NOT IN (
               'Africa', 'Antarctica', 'Asia', 'Europe', 'North America', 'Oceania', 'South America')) AS bad_continent
    FROM cells
    GROUP BY ALL
),
typed_lines AS (
    SELECT *, coalesce(split_fault, if(misfits IS NOT NULL, 'type', NULL)) AS fault
    FROM split_lines LEFT JOIN line_values USING (dump_id, line_no)
),
dumped_city AS (
    SELECT dump_id, line_no, try_cast(v[1] AS BIGINT) AS id, v[2] AS name, v[3] AS country_code, v[4] AS district,
           try_cast(v[5] AS INT) AS population
    FROM typed_lines
    WHERE table_name = 'city' AND fault IS NULL
)
