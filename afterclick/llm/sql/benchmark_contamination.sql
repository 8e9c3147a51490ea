WITH texts AS (
    SELECT doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE item_id IS NOT NULL AND len(words) > 0
), phrases AS (
    SELECT doc_id, item_id, width, unnest(range(len(words) - width + 1)) AS place,
           unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM texts JOIN widths ON item_id IS NULL OR width = least(len(words), 10)
), hits AS (
    SELECT doc.doc_id, CAST(item.item_id AS VARCHAR) AS item, unnest(range(doc.place, doc.place + doc.width)) AS word
    FROM phrases doc JOIN phrases item USING (phrase) WHERE doc.item_id IS NULL AND item.item_id IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE item_id IS NULL GROUP BY doc_id, n_words
