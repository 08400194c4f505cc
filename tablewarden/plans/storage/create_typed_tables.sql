WITH
-- include plans/statistics/published_cells.sql
SELECT table_name, column_name, column_no,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type,
       if(column_name = 'gnp', 'GNP is Gross national product', NULL) AS column_comment,
       coalesce(sum(n) FILTER (value IS NOT NULL), 0)::BIGINT AS n_values
FROM value_counts
GROUP BY ALL
