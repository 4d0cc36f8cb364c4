SELECT
    r.id AS route_id,
    u.id AS user_id,
    s.id AS route_details_id,
    d.id AS destinations_id,
    1 AS user_count,
    1 AS route_count,
    count(*) OVER (PARTITION BY r.id) AS total_destination
FROM route_details s
JOIN routes r ON r.id = s.route_id
JOIN users u ON u.id = r.user_id
JOIN destinations d ON d.id = s.destination_id
