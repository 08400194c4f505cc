WITH nested AS (
    SELECT code, name, (SELECT city.name FROM city WHERE id = capital) AS capital_name,
           (SELECT count(*) FROM city WHERE country_code = code) AS n_cities,
           coalesce((SELECT list(id ORDER BY city.population DESC, id)[1:10] FROM city WHERE country_code = code),
                    []) AS largest_city_ids,
           coalesce((SELECT list(language ORDER BY is_official DESC, percentage DESC, language)
                     FROM country_language WHERE country_code = code), []) AS languages
    FROM country
)
SELECT *, to_json(nested)::VARCHAR AS document FROM nested
