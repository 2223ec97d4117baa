WITH texts AS (
    SELECT
        doc_id,
        item_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT coalesce(item_id::VARCHAR, '') AS item_id, text FROM benchmark
    )
),
widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE item_id IS NOT NULL AND width > 0
),
windows AS (
    SELECT
        doc_id, item_id, width,
        unnest(range(len(words) - width + 1)) AS start,
        unnest([words[n + 1 : n + width] FOR n IN range(len(words) - width + 1)]) AS passage
    FROM texts, widths
    WHERE item_id IS NULL OR width = least(len(words), 10)
),
hits AS (
    SELECT own.doc_id, item.item_id, unnest(range(own.start, own.start + own.width)) AS word
    FROM windows own JOIN windows item USING (passage)
    WHERE own.item_id IS NULL AND item.item_id IS NOT NULL
)
SELECT
    doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT hits.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE texts.item_id IS NULL
GROUP BY doc_id
