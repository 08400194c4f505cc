SELECT *, to_json(entity)::VARCHAR AS json_text
FROM (SELECT code, code2, name, continent, population::BIGINT AS population FROM country) entity
