SELECT
    id,
    if(longitude::TEXT LIKE '%nan', NULL, longitude) AS longitude,
    if(latitude::TEXT LIKE '%nan', NULL, latitude) AS latitude,
    duration,
    stop_order AS "order",
    printf('%d days %s', floor(visit_start / 86400)::BIGINT, if(visit_start < 0, '+', ''))
        || strftime(TIMESTAMP '2000-01-01' + to_seconds(visit_start), '%H:%M:%S') AS visit_start,
    printf('%d days %s', floor(visit_end / 86400)::BIGINT, if(visit_end < 0, '+', ''))
        || strftime(TIMESTAMP '2000-01-01' + to_seconds(visit_end), '%H:%M:%S') AS visit_end
FROM route_details
