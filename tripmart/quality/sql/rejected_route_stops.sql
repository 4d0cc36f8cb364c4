SELECT
    s.id AS route_details_id, s.route_id, s.destination_id, r.user_id,
    CASE
        WHEN r.id IS NULL THEN 'no_route'
        WHEN u.id IS NULL THEN 'no_user'
        ELSE 'no_destination'
    END AS reason
FROM route_details s
LEFT JOIN routes r ON r.id = s.route_id
LEFT JOIN users u ON u.id = r.user_id
WHERE s.id NOT IN (SELECT route_details_id FROM {{routes_fact}})
