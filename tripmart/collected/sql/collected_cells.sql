-- Every field of every file: its line, counted from 0 for the header, and its column's name.
WITH decoded AS (
    SELECT
        file_name,
        array_to_string(
            [chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(csv_bytes), '..')], ''
        ) AS content
    FROM collected_files
),
tokens AS (
    SELECT file_name, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (
        SELECT
            file_name,
            regexp_extract_all(
                ltrim(content, chr(10) || chr(13)) || chr(10),
                '(?:"(?:[^"]|"")*"|[^,\r\n]*)(?:,|[\r\n]+)'
            ) AS found
        FROM decoded
        WHERE trim(content, chr(10) || chr(13)) <> ''
    )
),
lined AS (
    SELECT
        file_name, place,
        regexp_replace(token, '(,|[\r\n]+)$', '') AS written,
        count(*) FILTER (token NOT LIKE '%,') OVER (
            PARTITION BY file_name ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line
    FROM tokens
),
cells AS (
    SELECT
        file_name, line,
        row_number() OVER (PARTITION BY file_name, line ORDER BY place) AS field,
        if(written LIKE '"%', replace(written[2:-2], '""', '"'), written) AS text
    FROM lined
)
SELECT
    file_name, cells.line, header.text AS column_name,
    CASE WHEN cells.text NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) THEN cells.text END AS text
FROM cells
JOIN (SELECT * FROM cells WHERE line = 0) header USING (file_name, field)
