WITH versions AS (
    SELECT * EXCLUDE (created_at, updated_at, deleted_at) FROM {{destinations_without_nan}}
    UNION BY NAME
    SELECT * EXCLUDE (created_at, updated_at, deleted_at) FROM {{destination_extracts_without_nan}}
),
compared AS (
    SELECT
        extracted_at,
        row_number() OVER history = 1 AS is_first,
        list_distinct([
            if(category_id IS DISTINCT FROM lag(category_id) OVER history, 'category_id', NULL),
            if(name IS DISTINCT FROM lag(name) OVER history, 'name', NULL),
            if(description IS DISTINCT FROM lag(description) OVER history, 'description', NULL),
            if(open_time IS DISTINCT FROM lag(open_time) OVER history, 'open_time', NULL),
            if(close_time IS DISTINCT FROM lag(close_time) OVER history, 'close_time', NULL),
            if(entry_price IS DISTINCT FROM lag(entry_price) OVER history, 'entry_price', NULL),
            if(longitude IS DISTINCT FROM lag(longitude) OVER history, 'longitude', NULL),
            if(latitude IS DISTINCT FROM lag(latitude) OVER history, 'latitude', NULL),
            if(visit_count IS DISTINCT FROM lag(visit_count) OVER history, 'visit_count', NULL)
        ]) AS changed
    FROM versions
    WINDOW history AS (PARTITION BY id ORDER BY extracted_at NULLS FIRST)
)
SELECT extract_date, change, count(*) AS versions
FROM (
    SELECT
        extracted_at::DATE AS extract_date,
        unnest(if(is_first, ['inserted'], if(changed = [], ['nothing'], changed))) AS change
    FROM compared
    WHERE extracted_at IS NOT NULL
)
GROUP BY ALL
