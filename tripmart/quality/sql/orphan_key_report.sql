WITH links (table_name, column_name, target, keys) AS (
    SELECT 'destinations', 'category_id', 'categories', list(category_id)
    FROM destinations
    UNION ALL
    SELECT 'destination_media', 'destination_id', 'destinations', list(destination_id)
    FROM destination_media
    UNION ALL
    SELECT 'destination_facilities', 'destination_id', 'destinations', list(destination_id)
    FROM destination_facilities
    UNION ALL
    SELECT 'destination_facilities', 'facility_id', 'facility', list(facility_id)
    FROM destination_facilities
    UNION ALL
    SELECT 'destination_addresses', 'destination_id', 'destinations', list(destination_id)
    FROM destination_addresses
    UNION ALL
    SELECT 'destination_addresses', 'province_id', 'province', list(province_id)
    FROM destination_addresses
    UNION ALL
    SELECT 'destination_addresses', 'city_id', 'city', list(city_id)
    FROM destination_addresses
    UNION ALL
    SELECT 'destination_addresses', 'subdistrict_id', 'subdistrict', list(subdistrict_id)
    FROM destination_addresses
    UNION ALL
    SELECT 'routes', 'user_id', 'users', list(user_id)
    FROM routes
    UNION ALL
    SELECT 'route_details', 'route_id', 'routes', list(route_id)
    FROM route_details
    UNION ALL
    SELECT 'route_details', 'destination_id', 'destinations', list(destination_id)
    FROM route_details
),
targets (kind, id) AS (
    SELECT kind, id FROM lookups
    UNION ALL SELECT 'categories', id FROM categories
    UNION ALL SELECT 'destinations', id FROM destinations
    UNION ALL SELECT 'users', id FROM users
    UNION ALL SELECT 'routes', id FROM routes
),
orphans AS (
    SELECT table_name, column_name, count(key) AS orphan_rows, count(DISTINCT key) AS orphan_keys
    FROM (SELECT * EXCLUDE (keys), unnest(keys) AS key FROM links)
    ANTI JOIN targets ON kind = target AND id = key
    GROUP BY ALL
)
SELECT
    table_name, column_name,
    coalesce(len(keys), 0) AS row_count,
    coalesce(len(keys) - list_count(keys), 0) AS null_keys,
    coalesce(orphan_rows, 0) AS orphan_rows,
    coalesce(orphan_keys, 0) AS orphan_keys
FROM links
LEFT JOIN orphans USING (table_name, column_name)
