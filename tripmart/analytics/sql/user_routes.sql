SELECT DISTINCT
    f.user_id, u.username, f.route_id, r.name AS route_name, r.price, f.total_destination
FROM {{routes_fact}} f
JOIN users u ON u.id = f.user_id
JOIN {{dim_routes}} r ON r.id = f.route_id
