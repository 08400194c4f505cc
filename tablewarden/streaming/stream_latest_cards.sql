WITH
-- include plans/api/response_records.sql
SELECT code, response_id, fetched_at, flag_url, title, subtitle, population_label
FROM cards
WHERE code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC, response_id DESC, item_no DESC) = 1
