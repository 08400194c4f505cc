WITH
-- include plans/staging/staged_rows.sql
SELECT foreign_key AS rule_name, row_id, load_id, parent_key AS missing_key FROM orphans
