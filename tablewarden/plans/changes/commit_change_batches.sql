WITH
-- include plans/changes/valid_changes.sql
,
deciding AS (
    SELECT change_id FROM changes
    WHERE batch_id NOT IN (SELECT batch_id FROM changes WHERE NOT is_valid)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY made_at DESC, change_id DESC) = 1 AND op = 'save'
)
SELECT batch_id, count(*) AS n_changes, count(*) FILTER (NOT is_valid) AS n_invalid,
       min(changes.change_id) FILTER (NOT is_valid) AS first_invalid_change_id, bool_and(is_valid) AS committed,
       count(deciding.change_id) AS n_rows_written
FROM changes LEFT JOIN deciding USING (change_id)
GROUP BY batch_id
