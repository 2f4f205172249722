WITH texts AS (
    SELECT * EXCLUDE (text),
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)
), runs AS (
    SELECT id, is_item, first,
           list(word) OVER (PARTITION BY id, is_item ORDER BY first
                            ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS onward
    FROM (SELECT id, is_item, unnest(words) AS word, generate_subscripts(words, 1) AS first
          FROM texts)
), items AS (
    SELECT id AS item_id, len(onward) AS size, onward AS passage
    FROM runs WHERE is_item AND (size = 10 OR first = 1)
), windows AS (
    SELECT id AS doc_id, first, size, onward[:size] AS passage
    FROM runs JOIN (SELECT DISTINCT size FROM items) ON size <= len(onward)
    WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS listed
    FROM (SELECT doc_id, item_id, unnest(range(first, first + size)) AS word
          FROM windows JOIN items USING (size, passage))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON doc_id = id
WHERE NOT is_item
