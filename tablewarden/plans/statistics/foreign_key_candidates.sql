WITH
-- include plans/statistics/published_cells.sql
,
held AS (
    SELECT table_name || '.' || column_name AS name, data_type = 'VARCHAR' AS is_text, value,
           count(*) OVER own AS n_values, max(n) OVER own = 1 AS is_unique
    FROM value_counts
    WHERE value IS NOT NULL AND data_type IN ('VARCHAR', 'SMALLINT', 'INTEGER', 'BIGINT')
    WINDOW own AS (PARTITION BY table_name, column_name)
)
SELECT child.name AS child_column, parent.name AS parent_column, child.n_values AS n_child_values,
       count(*) AS n_contained, parent.is_unique AS parent_unique,
       parent.is_unique AND count(*) = child.n_values AS is_candidate
FROM held child JOIN held parent USING (is_text, value)
WHERE child.name <> parent.name
GROUP BY child.name, parent.name, child.n_values, parent.is_unique
