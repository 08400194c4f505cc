WITH
-- include plans/api/response_records.sql
SELECT response_id, item_no, flag_url, title, subtitle, population_label FROM cards
