SELECT id, array_to_string(list_transform(
    [id::VARCHAR, name, country_code, district, population::VARCHAR],
    lambda text: replace(replace(replace(replace(replace(replace(replace(
        text, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), chr(8), '\b'), chr(12), '\f'), chr(11), '\v')
), chr(9)) AS line
FROM city
