SELECT
    r.id AS id_routes, s.id AS id_route_details, u.id AS id_routes_users, d.id AS id_destinations,
    r.name AS name_routes_users, d.name AS name_destinations, u.username,
    s.longitude AS longitude_routes_users, s.latitude AS latitude_routes_users,
    d.longitude AS longitude_destinations, d.latitude AS latitude_destinations,
    r.created_at AS created_at_routes, u.created_at AS created_at_users, d.created_at
FROM route_details s
JOIN routes r ON r.id = s.route_id
JOIN users u ON u.id = r.user_id
JOIN destinations d ON d.id = s.destination_id
