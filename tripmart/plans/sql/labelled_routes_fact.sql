-- As the staged refresh publishes it, with the sign-up's time of day kept as text.
SELECT
    f.route_details_id, f.route_id, f.user_id, f.destinations_id, f.total_destination,
    r.name AS route_name, u.username, d.name AS destination, s.visit_start,
    strftime(u.created_at, '%Y-%m-%d %H:%M:%S') AS tanggallengkap
FROM {{routes_fact}} f
JOIN routes r ON r.id = f.route_id
JOIN users u ON u.id = f.user_id
JOIN destinations d ON d.id = f.destinations_id
JOIN {{dim_route_details}} s ON s.id = f.route_details_id
