WITH cells AS (
    SELECT id, country_code, unnest(['name', 'district']) AS column_name, unnest([name, district]) AS value FROM city
),
intact AS (
    SELECT DISTINCT country_code, column_name, value AS candidate FROM cells WHERE NOT contains(value, chr(65533))
),
damaged AS (FROM cells WHERE contains(value, chr(65533))),
fitting AS (
    SELECT id, column_name, candidate
    FROM damaged JOIN intact USING (country_code, column_name)
    WHERE length(candidate) = length(value) AND list_bool_and(list_transform(
        generate_series(1, length(value)),
        lambda i: if(value[i] = chr(65533), unicode(candidate[i]) > 127, candidate[i] = value[i])))
)
SELECT id, column_name, value AS damaged, count(candidate) AS n_candidates,
       if(count(candidate) = 1, min(candidate), NULL) AS repaired
FROM damaged LEFT JOIN fitting USING (id, column_name)
GROUP BY id, column_name, value
