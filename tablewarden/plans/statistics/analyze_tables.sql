WITH
-- include plans/statistics/published_cells.sql
SELECT table_name, column_name, sum(n)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (value IS NULL), 0) / nullif(sum(n), 0) AS null_frac, count(value) AS n_distinct,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
       sum(n * if(data_type = 'FLOAT', 4, strlen(value))) FILTER (value IS NOT NULL)
           / sum(n) FILTER (value IS NOT NULL) AS avg_width
FROM value_counts
GROUP BY ALL
