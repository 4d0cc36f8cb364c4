WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, encode(coalesce(text, '')) AS content
    FROM documents
), bytes AS (
    SELECT row_no, doc_id, place, content[place:place] AS byte, content[place:place + 49] AS string
    FROM (SELECT *, unnest(generate_series(1, octet_length(content))) AS place FROM texts)
), starts AS (
    SELECT *,
        octet_length(string) = 50
            AND min(doc_id) OVER (PARTITION BY string) IS DISTINCT FROM doc_id AS repeats
    FROM bytes
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM starts
), spans AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY row_no ORDER BY place) AS opens
    FROM judged
)
SELECT
    texts.doc_id,
    count(place) AS n_bytes,
    count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM texts LEFT JOIN spans USING (row_no)
GROUP BY row_no, texts.doc_id
