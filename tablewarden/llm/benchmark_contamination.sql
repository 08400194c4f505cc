WITH worded_items AS (
    SELECT item_id, text, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words, least(len(words), 5) AS width
    FROM (SELECT DISTINCT item_id, text FROM benchmark)
    WHERE len(words) > 0
),
item_shingles AS (
    SELECT DISTINCT item_id, text, unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS shingle
    FROM worded_items
),
worded_documents AS (
    SELECT doc_id, md5(text) AS version, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words,
           unnest((SELECT list(DISTINCT width) FROM worded_items)) AS width
    FROM documents
),
document_shingles AS (
    SELECT DISTINCT doc_id, version, unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS shingle
    FROM worded_documents
),
sized AS (SELECT *, count(*) OVER (PARTITION BY item_id, text) AS n_shingles FROM item_shingles)
SELECT DISTINCT doc_id, item_id, count(*) AS n_shared, n_shingles, n_shared / n_shingles AS containment
FROM document_shingles JOIN sized USING (shingle)
GROUP BY doc_id, version, item_id, text, n_shingles
HAVING 100 * n_shared >= 80 * n_shingles
