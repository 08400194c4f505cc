SELECT *, 7 AS n_members,
       (id IS NULL)::INT + (name IS NULL)::INT + (country_code IS NULL)::INT + (district IS NULL)::INT
           + (population IS NULL)::INT AS n_null_members
FROM staged_city
