SELECT
    coalesce(strftime(r.created_at, '%Y-%m'), 'unknown') AS route_month,
    count(*) AS fact_rows,
    count(DISTINCT f.route_id) AS routes,
    count(DISTINCT f.user_id) AS users,
    count(DISTINCT f.destinations_id) AS destinations,
    max(f.total_destination) AS longest_route
FROM {{routes_fact}} f
JOIN routes r ON r.id = f.route_id
GROUP BY route_month
