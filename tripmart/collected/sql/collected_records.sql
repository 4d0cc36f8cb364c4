SELECT
    file_name,
    line AS record_no,
    max(text) FILTER (column_name = 'row_no') AS row_no,
    max(text) FILTER (column_name = 'name') AS name,
    max(text) FILTER (column_name = 'category') AS category,
    max(text) FILTER (column_name = 'description') AS description,
    max(text) FILTER (column_name = 'entry_price') AS entry_price,
    max(text) FILTER (column_name = 'latitude') AS latitude,
    max(text) FILTER (column_name = 'longitude') AS longitude,
    max(text) FILTER (column_name = 'province') AS province,
    max(text) FILTER (column_name = 'postal_code') AS postal_code,
    max(text) FILTER (column_name = 'facilities') AS facilities,
    max(text) FILTER (column_name = 'video_url') AS video_url
FROM {{collected_cells}}
WHERE line > 0
GROUP BY file_name, line
