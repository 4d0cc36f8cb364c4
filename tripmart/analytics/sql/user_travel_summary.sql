WITH visited AS (
    SELECT r.user_id, d.id, d.category_id
    FROM route_details s
    JOIN routes r ON r.id = s.route_id
    JOIN destinations d ON d.id = s.destination_id
)
SELECT
    u.id AS user_id,
    (SELECT count(*) FROM routes r WHERE r.user_id = u.id) AS routes,
    (SELECT coalesce(sum(price), 0) FROM routes r WHERE r.user_id = u.id
        AND price::TEXT NOT LIKE '%nan') AS total_price,
    (SELECT max(r.created_at) FROM routes r WHERE r.user_id = u.id) AS last_route_at,
    (SELECT count(*) FROM visited v WHERE v.user_id = u.id) AS stops,
    (SELECT count(DISTINCT v.id) FROM visited v WHERE v.user_id = u.id) AS destinations,
    (
        SELECT category_id FROM visited v
        WHERE v.user_id = u.id AND category_id IS NOT NULL
        GROUP BY category_id ORDER BY count(*) DESC, category_id LIMIT 1
    ) AS favourite_category_id
FROM users u
