SELECT * REPLACE (
    if(longitude::TEXT LIKE '%nan', NULL, longitude) AS longitude,
    if(latitude::TEXT LIKE '%nan', NULL, latitude) AS latitude
)
FROM route_details
