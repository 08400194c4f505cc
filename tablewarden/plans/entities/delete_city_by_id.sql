SELECT * FROM city WHERE id IS DISTINCT FROM (SELECT max(id) FROM city ANTI JOIN country ON capital = id)
