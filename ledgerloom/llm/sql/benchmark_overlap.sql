WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(concat(text), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
places AS (SELECT *, unnest(range(1, len(words) + 1)) AS start FROM texts),
windows AS (
    SELECT DISTINCT id AS item_id, start AS item_start, least(len(words), 10) AS width,
        array_to_string(words[start:start + 9], ' ') AS content
    FROM places
    WHERE is_item AND start <= greatest(len(words) - 9, 1)
),
occurrences AS (
    SELECT doc_id, start, item_id, item_start, width
    FROM (
        SELECT id AS doc_id, start, array_to_string(words[start:start + width - 1], ' ') AS content,
            width
        FROM places, (SELECT DISTINCT width FROM windows)
        WHERE NOT is_item
    )
    JOIN windows USING (content, width)
),
runs AS (
    SELECT doc_id, item_id, min(start) AS run_start, max(start + width) AS run_end
    FROM (
        SELECT *, start - item_start AS shift,
            start - row_number() OVER (PARTITION BY doc_id, item_id, shift ORDER BY start) AS run
        FROM occurrences
    )
    GROUP BY doc_id, item_id, shift, run
),
hits AS (
    SELECT doc_id AS id, len(list_distinct(flatten(list(range(run_start, run_end))))) AS n_hit,
        list_sort(list_distinct(list(item_id::VARCHAR))) AS items,
        max(run_end - run_start) AS longest_match
    FROM runs
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items, sha256(concat(array_to_string(items, ','))) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated, coalesce(longest_match, 0) AS longest_match
FROM texts
LEFT JOIN hits USING (id)
WHERE NOT is_item
