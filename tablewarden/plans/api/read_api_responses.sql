WITH
-- include plans/api/response_records.sql
FROM records
