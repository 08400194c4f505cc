WITH
-- include plans/staging/staged_rows.sql
,
broken(load_id, rule_name) AS (
    SELECT load_id, table_name || '_not_null' FROM staged_rows WHERE has_null
    UNION ALL
    SELECT load_id, 'country_continent_check' FROM staged_rows WHERE bad_continent
    UNION ALL
    SELECT load_id, table_name || '_pkey' FROM staged_rows
    QUALIFY null_key OR count(*) OVER (PARTITION BY table_name, load_id, key_1, key_2) > 1
    UNION ALL
    SELECT load_id, foreign_key FROM orphans
),
checked AS (
    SELECT load_id, unnest([
        'city_not_null', 'country_not_null', 'country_language_not_null', 'country_continent_check',
        'city_pkey', 'country_pkey', 'country_language_pkey',
        'country_fk', 'country_language_country_code_fkey', 'country_capital_fkey']) AS rule_name
    FROM (SELECT DISTINCT load_id FROM staged_rows)
)
SELECT load_id, rule_name, coalesce(violations, 0) AS violations,
       load_id NOT IN (SELECT load_id FROM broken) AS published
FROM checked LEFT JOIN (SELECT *, count(*) AS violations FROM broken GROUP BY ALL) USING (load_id, rule_name)
