WITH worded AS (
    SELECT row_number() OVER () AS row_no, doc_id, item_id, is_item,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (
        SELECT doc_id, text, false AS is_item FROM documents
        UNION ALL BY NAME
        SELECT item_id, text, true AS is_item FROM benchmark
    )
),
places AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (
        SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
    )
),
item_windows AS (
    SELECT item_id, ahead AS passage FROM places WHERE is_item AND (place = 1 OR len(ahead) = 10)
),
document_windows AS (
    SELECT doc_id, place, ahead[1 : width] AS passage
    FROM places, (SELECT DISTINCT len(passage) AS width FROM item_windows)
    WHERE NOT is_item
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(passage))) AS word
    FROM document_windows JOIN item_windows USING (passage)
),
tallies AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       tallies.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN tallies USING (doc_id)
WHERE NOT is_item
