WITH versions AS (
    SELECT DISTINCT
        id, extracted_at, name, category_id,
        if(entry_price::TEXT LIKE '%nan', NULL, entry_price) AS entry_price
    FROM destination_extracts
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY id ORDER BY extracted_at)
        - row_number() OVER (PARTITION BY id, name, category_id, entry_price ORDER BY extracted_at)
            AS run
    FROM versions
)
SELECT
    id,
    min(extracted_at) AS valid_from,
    lead(min(extracted_at)) OVER (PARTITION BY id ORDER BY min(extracted_at)) AS valid_to,
    name, category_id, entry_price,
    count(*) AS versions
FROM runs
GROUP BY id, name, category_id, entry_price, run
