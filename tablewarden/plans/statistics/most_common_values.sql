WITH cells AS (
    SELECT unnest(['name', 'country_code', 'district', 'population']) AS column_name,
           unnest([name, country_code, district, population::VARCHAR]) AS value
    FROM city
)
SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value))::INT AS place, value,
       count(*) AS n_rows, count(*) / (SELECT count(*) FROM city) AS share
FROM cells
GROUP BY column_name, value
QUALIFY place <= 100
