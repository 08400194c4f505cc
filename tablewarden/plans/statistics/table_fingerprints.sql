SELECT country_code, count(*) AS n_rows,
       bit_xor(('0x' || left(sha256(array_to_string(list_transform(
           [id::VARCHAR, name, country_code, district, population::VARCHAR],
           lambda text: strlen(text) || ':' || text), '')), 15))::BIGINT) AS fingerprint
FROM city
GROUP BY country_code
