WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS wording
    FROM split JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hit_words AS (
    SELECT doc.id, item.id::VARCHAR AS item_id,
        unnest(range(doc.start, doc.start + doc.width)) AS word_no
    FROM runs AS doc JOIN runs AS item USING (wording)
    WHERE item.is_item AND NOT doc.is_item
), hits AS (
    SELECT id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hit_words
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(hits.n_items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
    hits.id IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
