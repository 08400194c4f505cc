SELECT * FROM city WHERE id = (SELECT min(capital) FROM country)
