WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT row_no, unnest(words) AS word, unnest(generate_series(1, len(words))) AS place, len(words) AS size
    FROM texts
), runs AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    ) AS run
    FROM places
), starts AS (
    SELECT *, place + 34 <= size AND count(*) OVER (PARTITION BY run) > 1 AS repeats FROM runs
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM starts
)
SELECT
    doc_id,
    count(place) AS n_words,
    count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (row_no)
GROUP BY row_no, doc_id
