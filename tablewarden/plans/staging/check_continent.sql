SELECT row_id, load_id, code, continent
FROM staged_country
WHERE continent NOT IN ('Africa', 'Antarctica', 'Asia', 'Europe', 'North America', 'Oceania', 'South America')
