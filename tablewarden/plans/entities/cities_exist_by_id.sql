SELECT id, id IN (SELECT id FROM city) AS found, count(DISTINCT request_id) AS n_requests
FROM city_lookups
WHERE id IS NOT NULL
GROUP BY id
