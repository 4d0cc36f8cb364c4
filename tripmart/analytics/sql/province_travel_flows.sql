WITH provinces AS (SELECT id, lower(trim(name, ' ')) AS name FROM lookups WHERE kind = 'province')
SELECT
    home.id AS home_province_id,
    visited.id AS visited_province_id,
    count(*) AS stops,
    count(DISTINCT f.route_id) AS routes,
    count(DISTINCT f.user_id) AS travellers
FROM {{routes_fact}} f
JOIN users u ON u.id = f.user_id
LEFT JOIN (SELECT name, min(id) AS id FROM provinces GROUP BY name) home
    ON home.name = lower(trim(u.province, ' '))
LEFT JOIN {{first_addresses}} a ON a.destination_id = f.destinations_id
LEFT JOIN provinces visited ON visited.id = a.province_id
GROUP BY ALL
