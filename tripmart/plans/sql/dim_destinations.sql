SELECT
    id, name, description, open_time, close_time,
    if(entry_price::TEXT LIKE '%nan', NULL, entry_price) AS entry_price,
    if(longitude::TEXT LIKE '%nan', NULL, longitude) AS longitude,
    if(latitude::TEXT LIKE '%nan', NULL, latitude) AS latitude,
    visit_count
FROM destinations
