WITH rules(verdict, site, prefix) AS (VALUES
    ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
parts AS (
    SELECT row_number() OVER () AS place, page_id,
           regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS written,
           translate(written['host'], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           written['path'] AS path
    FROM pages
)
SELECT page_id, host, path, site || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON (host = site OR ends_with(host, '.' || site)) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY place ORDER BY length(rule) DESC) = 1
