SELECT DISTINCT change_id, op, code,
       CASE WHEN op NOT IN ('save', 'delete') THEN 'unknown_op'
            WHEN code IS NULL THEN 'no_key'
            WHEN op = 'delete' THEN 'accepted'
            WHEN code2 IS NULL OR name IS NULL OR continent IS NULL OR population IS NULL THEN 'null_value'
            WHEN length(rtrim(code, ' ')) > 3 OR length(rtrim(code2, ' ')) > 2 THEN 'too_wide'
            WHEN population NOT BETWEEN -2147483648 AND 2147483647 THEN 'out_of_range'
            WHEN continent NOT IN (
                'Africa', 'Antarctica', 'Asia', 'Europe', 'North America', 'Oceania', 'South America')
                THEN 'bad_continent'
            ELSE 'accepted' END AS verdict
FROM country_changes
