WITH planned AS (
    SELECT *, count(*) OVER (PARTITION BY destination_id) AS routes
    FROM (SELECT DISTINCT route_id, destination_id FROM route_details WHERE route_id IS NOT NULL)
),
pairs AS (
    SELECT
        a.destination_id, b.destination_id AS other_id, count(*) AS shared_routes,
        count(*) / (a.routes + b.routes - count(*)) AS similarity
    FROM planned a
    JOIN planned b ON b.route_id = a.route_id AND b.destination_id <> a.destination_id
    GROUP BY a.destination_id, b.destination_id, a.routes, b.routes
    HAVING count(*) >= 2
)
SELECT
    destination_id,
    row_number() OVER (PARTITION BY destination_id ORDER BY similarity DESC, other_id)::INTEGER
        AS place,
    other_id, shared_routes, similarity
FROM pairs
QUALIFY place <= 5
