WITH filled AS (
    SELECT 'destinations' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM {{destinations_without_nan}}
    UNION ALL BY NAME
    SELECT 'destination_media' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM destination_media
    UNION ALL BY NAME
    SELECT 'destination_facilities' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM destination_facilities
    UNION ALL BY NAME
    SELECT 'destination_addresses' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM destination_addresses
    UNION ALL BY NAME
    SELECT 'users' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM users
    UNION ALL BY NAME
    SELECT 'routes' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM {{routes_without_nan}}
    UNION ALL BY NAME
    SELECT 'route_details' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM {{route_details_without_nan}}
    UNION ALL BY NAME
    SELECT 'destination_extracts' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM {{destination_extracts_without_nan}}
)
SELECT table_name, column_name, row_count, row_count - present AS missing
FROM (
    UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE present
)
