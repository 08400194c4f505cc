WITH subsets AS (
    SELECT range AS bits,
           concat_ws(',', if(bits & 1 > 0, 'name', NULL), if(bits & 2 > 0, 'country_code', NULL),
                     if(bits & 4 > 0, 'district', NULL), if(bits & 8 > 0, 'population', NULL)) AS column_names
    FROM range(1, 16)
),
combinations AS (
    SELECT bits, count(*) AS n
    FROM subsets, city
    GROUP BY bits, if(bits & 1 > 0, name, ''), if(bits & 2 > 0, country_code, ''), if(bits & 4 > 0, district, ''),
             if(bits & 8 > 0, population, 0)
)
SELECT column_names, count(n) AS n_distinct, coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS n_rows_sharing,
       coalesce(max(n), 0) AS largest_group, n_rows_sharing = 0 AS is_key
FROM subsets LEFT JOIN combinations USING (bits)
GROUP BY column_names
