WITH
-- include plans/changes/replayed_changes.sql
SELECT change_id, id, outcome, population_before FROM replayed
