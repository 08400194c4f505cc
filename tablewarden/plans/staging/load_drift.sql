WITH staged AS (SELECT load_id, population FROM staged_city WHERE population IS NOT NULL),
loads AS (
    SELECT load_id, count(*) AS n_values,
           list(population ORDER BY population)[(count(*) + 1) // 2] AS median_population
    FROM staged
    GROUP BY load_id
),
pooled AS (
    SELECT load_id, population, 1 AS own FROM staged
    UNION ALL
    SELECT load_id, population, 0 FROM loads, city
),
gaps AS (
    SELECT load_id,
           abs(sum(own) OVER up_to / sum(own) OVER whole
               - sum(1 - own) OVER up_to / nullif(sum(1 - own) OVER whole, 0)) AS gap
    FROM pooled
    WINDOW whole AS (PARTITION BY load_id), up_to AS (PARTITION BY load_id ORDER BY population)
)
SELECT load_id, n_values, median_population, max(gap) AS distance
FROM loads JOIN gaps USING (load_id)
GROUP BY ALL
