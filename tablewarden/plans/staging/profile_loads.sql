WITH cells AS (
    SELECT load_id, unnest(['id', 'name', 'country_code', 'district', 'population']) AS column_name,
           unnest([id::VARCHAR, name, country_code, district, population::VARCHAR]) AS text,
           unnest([id, NULL, NULL, NULL, population]) AS number
    FROM staged_city
)
SELECT load_id, column_name, count(*) AS n_rows, (count(*) - count(text)) / count(*) AS null_frac,
       count(DISTINCT text) AS n_distinct, avg(strlen(text)) AS avg_width,
       coalesce(min(number)::VARCHAR, min(text)) AS min_value, coalesce(max(number)::VARCHAR, max(text)) AS max_value
FROM cells
GROUP BY ALL
