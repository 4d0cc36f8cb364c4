WITH detected AS (
    SELECT coalesce(list(column_name), []) AS times
    FROM {{detect_timestamp_columns}}
    WHERE table_name = 'destination_extracts' AND is_timestamp
)
SELECT e.* REPLACE (
    if('name' IN times, (name || ' 00:00:00')[:19], name) AS name,
    if('description' IN times, (description || ' 00:00:00')[:19], description) AS description,
    if('open_time' IN times, (open_time || ' 00:00:00')[:19], open_time) AS open_time,
    if('close_time' IN times, (close_time || ' 00:00:00')[:19], close_time) AS close_time,
    if('created_at' IN times, (created_at || ' 00:00:00')[:19], created_at) AS created_at,
    if('updated_at' IN times, (updated_at || ' 00:00:00')[:19], updated_at) AS updated_at,
    if('deleted_at' IN times, (deleted_at || ' 00:00:00')[:19], deleted_at) AS deleted_at,
    if(entry_price::TEXT LIKE '%nan', NULL, entry_price) AS entry_price,
    if(longitude::TEXT LIKE '%nan', NULL, longitude) AS longitude,
    if(latitude::TEXT LIKE '%nan', NULL, latitude) AS latitude,
    strftime(extracted_at, '%Y-%m-%d %H:%M:%S') AS extracted_at
)
FROM destination_extracts e, detected
