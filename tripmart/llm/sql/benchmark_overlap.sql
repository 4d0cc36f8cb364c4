WITH both_tables AS (
    SELECT row_number() OVER () AS row_no, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), places AS (
    SELECT *, unnest(generate_series(1, len(words))) AS place FROM both_tables
), windows AS (
    SELECT id::VARCHAR AS item, least(13, len(words)) AS size,
        array_to_string(words[place:place + size - 1], ' ') AS run
    FROM places WHERE is_item AND place + size - 1 <= len(words)
), occurrences AS (
    SELECT row_no, item, unnest(range(place, place + size)) AS hit
    FROM (
        SELECT row_no, place, size, array_to_string(words[place:place + size - 1], ' ') AS run
        FROM places, (SELECT DISTINCT size FROM windows) WHERE NOT is_item
    ) JOIN windows USING (size, run)
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    count(DISTINCT hit) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM both_tables LEFT JOIN occurrences USING (row_no)
WHERE NOT is_item
GROUP BY row_no, doc_id, n_words
