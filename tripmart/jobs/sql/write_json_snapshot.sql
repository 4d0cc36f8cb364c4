WITH records AS (
    SELECT 'destinations' AS table_name, id, created_at, [UNPACK(COLUMNS(*)::VARCHAR)] AS content
    FROM {{destinations_without_nan}}
    UNION ALL
    SELECT 'routes', id, created_at, [UNPACK(COLUMNS(*)::VARCHAR)] FROM {{routes_without_nan}}
    UNION ALL
    SELECT 'users', id, created_at, [UNPACK(COLUMNS(*)::VARCHAR)] FROM users
    UNION ALL
    SELECT 'route_details', id, NULL, [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM {{route_details_without_nan}}
)
SELECT
    table_name,
    records.id,
    len(content)::INTEGER AS members,
    (len(content) - list_count(content))::INTEGER AS null_members,
    strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at,
    stops.visit_start
FROM records
LEFT JOIN (SELECT 'route_details' AS table_name, * FROM {{dim_route_details}}) stops
    USING (table_name, id)
