-- Shared steps: the columns of the published tables, and their cells as text.
published_columns AS (
    SELECT table_name, column_name, ordinal_position AS column_no, data_type
    FROM information_schema.columns
    WHERE table_name IN ('city', 'country', 'country_language')
),
cells AS (
    SELECT 'city' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM city) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'country', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM country) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'country_language', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM country_language) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
),
value_counts AS (
    SELECT table_name, column_name, column_no, data_type,
           if(data_type = 'FLOAT' AND text = '-0.0', '0.0', text) AS value, count(cells.table_name) AS n
    FROM published_columns LEFT JOIN cells USING (table_name, column_name)
    GROUP BY ALL
)
