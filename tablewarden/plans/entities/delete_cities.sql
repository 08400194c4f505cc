SELECT *, EXISTS (FROM city_changes c WHERE op = 'delete' AND c.id = city.id) AS delete_refused
FROM city
WHERE NOT delete_refused OR EXISTS (FROM country WHERE capital = id)
