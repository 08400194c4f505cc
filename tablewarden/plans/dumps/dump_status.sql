-- Shared steps: the status of every dump.
-- include plans/dumps/typed_lines.sql
,
keyed AS (
    SELECT dump_id, table_name, if(table_name = 'country_language', v[1:2], v[1:1]) AS own_key,
           if(table_name = 'country', 'city', 'country') AS parent_table,
           CASE table_name WHEN 'city' THEN v[3] WHEN 'country' THEN v[14] ELSE v[1] END AS parent_key
    FROM typed_lines
),
committing AS (
    SELECT dump_id FROM marked m
    WHERE latin1 = 'COMMIT;' AND NOT EXISTS (
        FROM blocks b WHERE b.dump_id = m.dump_id AND (closing_line_no IS NULL OR closing_line_no > m.line_no))
),
orphaned AS (
    SELECT dump_id FROM keyed child
    WHERE parent_key IS NOT NULL AND NOT EXISTS (
        FROM keyed parent
        WHERE parent.dump_id = child.dump_id AND parent.table_name = child.parent_table
          AND parent.own_key[1] = child.parent_key)
),
dump_status AS (
    SELECT dump_id,
           CASE WHEN dump_id NOT IN (FROM committing) THEN 'incomplete'
                WHEN dump_id IN (SELECT dump_id FROM typed_lines WHERE fault IS NOT NULL) THEN 'bad_line'
                WHEN dump_id IN (SELECT dump_id FROM typed_lines WHERE first_null IS NOT NULL OR bad_continent)
                    THEN 'bad_row'
                WHEN dump_id IN (SELECT dump_id FROM keyed GROUP BY dump_id, table_name, own_key HAVING count(*) > 1)
                    THEN 'duplicate_key'
                WHEN dump_id IN (FROM orphaned) THEN 'orphan'
                ELSE 'committed'
           END AS status
    FROM (SELECT DISTINCT dump_id FROM dump_lines)
),
valid_dumps AS (SELECT dump_id FROM dump_status WHERE status = 'committed')
