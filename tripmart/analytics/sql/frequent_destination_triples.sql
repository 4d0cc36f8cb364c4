WITH planned AS (SELECT DISTINCT route_id, destination_id AS id FROM route_details)
SELECT a.id AS first_id, b.id AS second_id, c.id AS third_id, count(*) AS routes
FROM planned a
JOIN planned b ON b.route_id = a.route_id AND b.id > a.id
JOIN planned c ON c.route_id = a.route_id AND c.id > b.id
GROUP BY a.id, b.id, c.id
HAVING count(*) >= 20
