WITH texts AS (
    SELECT doc_id, NULL AS item_id, true AS is_document, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, false, text FROM benchmark
), split AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id, item_id, is_document,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT item_id, least(len(words), 10) AS size,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
    FROM split WHERE NOT is_document AND len(words) > 0
), phrases AS (
    SELECT line, unnest(generate_series(1, len(words) - size + 1)) AS place,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN generate_series(1, len(words) - size + 1)]) AS phrase
    FROM split, (SELECT DISTINCT size FROM windows) WHERE is_document
), hits AS (
    SELECT line, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT line, item_id, unnest(range(place, place + size)) AS word FROM phrases JOIN windows USING (phrase))
    GROUP BY line
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.line IS NOT NULL AS contaminated
FROM split LEFT JOIN hits ON split.line = hits.line
WHERE is_document
