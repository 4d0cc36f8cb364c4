SELECT
    id, name,
    if(start_longitude::TEXT LIKE '%nan', NULL, start_longitude) AS start_longitude,
    if(start_latitude::TEXT LIKE '%nan', NULL, start_latitude) AS start_latitude,
    if(price::TEXT LIKE '%nan', NULL, price) AS price
FROM routes
