WITH cells AS (
    SELECT unnest(['id', 'population', 'name']) AS column_name, unnest([id, population, NULL]) AS number,
           unnest([id::VARCHAR, population::VARCHAR, name]) AS bound
    FROM city
),
ranked AS (
    SELECT column_name, bound, row_number() OVER ascending AS place, count(*) OVER ascending AS n_at_or_below
    FROM cells
    WINDOW ascending AS (PARTITION BY column_name ORDER BY number, bound)
),
wanted AS (
    SELECT range::INT AS bound_no, greatest(1, (range * (SELECT count(*) FROM city) + 99) // 100) AS place
    FROM range(101)
)
SELECT column_name, bound_no, bound, n_at_or_below FROM ranked JOIN wanted USING (place)
