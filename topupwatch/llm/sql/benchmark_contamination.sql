WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, regexp_extract_all(lower(text), '[\pL\pN]+') AS words FROM documents
    UNION ALL
    SELECT 'item', item_id, regexp_extract_all(lower(text), '[\pL\pN]+') FROM benchmark
), shingles AS (
    SELECT DISTINCT side, id, unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS shingle
    FROM texts
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS item_shingles FROM shingles WHERE side = 'item'
)
SELECT id AS doc_id, item_id, count(*) AS shared_shingles, item_shingles, count(*) / item_shingles AS containment
FROM shingles JOIN items USING (shingle)
WHERE side = 'document'
GROUP BY id, item_id, item_shingles
HAVING containment >= 0.8
