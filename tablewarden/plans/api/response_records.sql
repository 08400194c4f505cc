-- Shared steps: each response once, the members of its objects, and the objects as typed records.
-- DuckDB accepts trailing commas and NaN, so these are looked for outside the strings.
responses AS (
    SELECT DISTINCT response_id, fetched_at,
           CASE WHEN NOT json_valid(body) THEN NULL
                WHEN regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
                    THEN NULL
                WHEN json_type(body) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(body, '$[*]')) THEN body
           END AS readable_body
    FROM api_responses
),
objects AS (
    SELECT response_id, fetched_at, key::INT + 1 AS item_no, value AS object FROM responses, json_each(readable_body)
),
members AS (
    SELECT response_id, item_no, key AS member_name, type = 'NULL' AS is_null,
           if(type = 'VARCHAR', value ->> '$', NULL) AS text,
           if(type IN ('BIGINT', 'UBIGINT'), try_cast(value::VARCHAR AS BIGINT), NULL) AS number
    FROM objects, json_each(object)
    QUALIFY id = max(id) OVER (PARTITION BY response_id, item_no, key)
),
records AS (
    SELECT response_id, item_no, fetched_at, max(text) FILTER (member_name = 'code') AS code,
           max(text) FILTER (member_name = 'code2') AS code2, max(text) FILTER (member_name = 'name') AS name,
           max(text) FILTER (member_name = 'continent') AS continent,
           max(number) FILTER (member_name = 'population') AS population
    FROM objects LEFT JOIN members USING (response_id, item_no)
    GROUP BY ALL
),
cards AS (
    SELECT *, concat('http://flags.example/', code2, '/flat/64.png') AS flag_url, coalesce(name, '') AS title,
           coalesce(continent, '') AS subtitle, concat(population, ' habs') AS population_label
    FROM records
)
