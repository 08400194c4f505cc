SELECT code, name, continent, population::BIGINT AS population FROM staged_country
