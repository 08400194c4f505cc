SELECT code, code2, name, continent, population::BIGINT AS population FROM country
