SELECT DISTINCT request_id, city.* FROM city_lookups JOIN city USING (id)
