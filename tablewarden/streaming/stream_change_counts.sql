SELECT date_trunc('hour', made_at) AS hour_start, count(*) FILTER (op = 'save') AS n_saves,
       count(*) FILTER (op = 'delete') AS n_deletes, count(*) FILTER (op NOT IN ('save', 'delete')) AS n_other,
       count(DISTINCT id) AS n_cities, count(*) FILTER (received_at > made_at + INTERVAL 600 SECONDS) AS n_late
FROM (SELECT DISTINCT * FROM city_changes)
GROUP BY hour_start
