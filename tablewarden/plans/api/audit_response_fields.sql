WITH
-- include plans/api/response_records.sql
,
names AS (
    SELECT member_name, bool_or(declared) AS declared
    FROM (SELECT unnest(['code', 'code2', 'name', 'continent', 'population']) AS member_name, true AS declared
          UNION
          SELECT member_name, false FROM members)
    GROUP BY member_name
)
SELECT member_name, declared, (SELECT count(*) FROM objects) - count(item_no) AS n_absent,
       count(*) FILTER (is_null) AS n_null,
       count(*) FILTER (declared AND NOT is_null
                        AND if(member_name = 'population', number IS NULL, text IS NULL)) AS n_wrong_type,
       count(item_no) - n_null - n_wrong_type AS n_ok
FROM names LEFT JOIN members USING (member_name)
GROUP BY member_name, declared
