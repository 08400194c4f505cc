WITH attempts(table_name, n_before, n_blocking, column_names) AS (
    SELECT 'city', count(*), (SELECT count(*) FROM country SEMI JOIN city ON id = capital),
           'id,name,country_code,district,population'
    FROM city
    UNION ALL
    SELECT 'country', count(*),
           (SELECT count(*) FROM city SEMI JOIN country ON code = country_code)
               + (SELECT count(*) FROM country_language SEMI JOIN country ON code = country_code),
           'code,name,continent,region,surface_area,indep_year,population,life_expectancy,gnp,gnp_old,'
               || 'local_name,government_form,head_of_state,capital,code2'
    FROM country
    UNION ALL
    SELECT 'country_language', count(*), 0, 'country_code,language,is_official,percentage' FROM country_language
    UNION ALL
    SELECT 'staged_city', count(*), 0, 'row_id,load_id,id,name,country_code,district,population' FROM staged_city
)
SELECT table_name, n_before, n_blocking, if(n_blocking = 0, 0, n_before) AS n_after, column_names FROM attempts
