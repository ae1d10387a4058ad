WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), items AS (
    SELECT id, words, least(10, len(words)) AS size FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT id, unnest([array_to_string(words[i:i + size - 1], ' ')
        FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM items
), runs AS (
    SELECT id, size, unnest(range(1, len(words) - size + 2)) AS place,
        unnest([array_to_string(words[i:i + size - 1], ' ')
            FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM items)) AS size
        FROM texts WHERE NOT is_item)
), hits AS (
    SELECT runs.id, list_unique(flatten(list(range(place, place + size)))) AS n_hit,
        list_sort(list(DISTINCT windows.id::VARCHAR)) AS item_ids
    FROM runs JOIN windows USING (run) GROUP BY runs.id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0)::BIGINT AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    item_ids IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
