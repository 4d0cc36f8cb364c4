-- Each fact gets one row of nulls that counts nowhere, so that empty tables are reported too.
WITH destination_fact AS (
    SELECT *, 1 AS is_row FROM {{destination_fact}} UNION ALL BY NAME SELECT NULL AS is_row
),
routes_fact AS (SELECT *, 1 AS is_row FROM {{routes_fact}} UNION ALL BY NAME SELECT NULL AS is_row),
joined (table_name, column_name, is_row, key, member) AS (
    SELECT 'destination_fact', 'destinations_id', is_row, destinations_id, id
    FROM destination_fact FULL JOIN {{dim_destinations}} ON id = destinations_id
    UNION ALL
    SELECT 'destination_fact', 'categories_id', is_row, categories_id, id
    FROM destination_fact FULL JOIN {{dim_categories}} ON id = categories_id
    UNION ALL
    SELECT 'destination_fact', 'medias_id', is_row, medias_id, id
    FROM destination_fact FULL JOIN {{dim_medias}} ON id = medias_id
    UNION ALL
    SELECT 'destination_fact', 'facilities_id', is_row, facilities_id, id
    FROM destination_fact FULL JOIN {{dim_facilities}} ON id = facilities_id
    UNION ALL
    SELECT 'destination_fact', 'address_id', is_row, address_id, id
    FROM destination_fact FULL JOIN {{dim_address}} ON id = address_id
    UNION ALL
    SELECT 'routes_fact', 'route_id', is_row, route_id, id
    FROM routes_fact FULL JOIN {{dim_routes}} ON id = route_id
    UNION ALL
    SELECT 'routes_fact', 'user_id', is_row, user_id, id
    FROM routes_fact FULL JOIN {{dim_users}} ON id = user_id
    UNION ALL
    SELECT 'routes_fact', 'route_details_id', is_row, route_details_id, id
    FROM routes_fact FULL JOIN {{dim_route_details}} ON id = route_details_id
    UNION ALL
    SELECT 'routes_fact', 'destinations_id', is_row, destinations_id, id
    FROM routes_fact FULL JOIN {{dim_destinations}} ON id = destinations_id
)
SELECT
    table_name, column_name,
    count(is_row) AS row_count,
    count(is_row) - count(key) AS null_keys,
    count(key) FILTER (member IS NULL) AS orphan_rows,
    count(DISTINCT key) FILTER (member IS NULL) AS orphan_keys,
    count(member) FILTER (is_row IS NULL) AS unused_targets
FROM joined
GROUP BY table_name, column_name
