WITH steps AS (
    SELECT
        extracted_at::DATE AS extract_date,
        if(entry_price::TEXT LIKE '%nan', NULL, entry_price) AS price,
        visit_count - lag(visit_count) OVER (PARTITION BY id ORDER BY extracted_at) AS difference
    FROM (SELECT DISTINCT * FROM destination_extracts WHERE visit_count IS NOT NULL)
)
SELECT
    extract_date,
    count(*) AS steps,
    count(*) FILTER (difference < 0) AS resets,
    sum(greatest(difference, 0))::BIGINT AS visits,
    coalesce(sum(greatest(difference, 0) * price), 0) AS revenue
FROM steps
WHERE difference IS NOT NULL
GROUP BY extract_date
