WITH popularity AS (
    SELECT
        destinations_id AS id,
        count(DISTINCT route_id) AS routes,
        count(DISTINCT user_id) AS travellers
    FROM {{routes_fact}}
    GROUP BY ALL
)
SELECT
    l.id AS province_id, l.name AS province,
    row_number() OVER (PARTITION BY l.id ORDER BY p.routes DESC, d.id)::INTEGER AS place,
    d.id AS destination_id, d.name AS destination, p.routes, p.travellers
FROM popularity p
JOIN destinations d ON d.id = p.id
JOIN (SELECT DISTINCT destination_id, province_id FROM destination_addresses) a
    ON a.destination_id = d.id
JOIN lookups l ON l.kind = 'province' AND l.id = a.province_id
QUALIFY place <= 5
