WITH counts (table_name, row_count, different, different_without_id) AS (
    SELECT 'destinations', count(*), count(DISTINCT (id, rest)), count(DISTINCT rest)
    FROM (SELECT id, row(*COLUMNS(* EXCLUDE id)) AS rest FROM {{destinations_without_nan}})
    UNION ALL
    SELECT 'destination_media', count(*), count(DISTINCT (id, rest)), count(DISTINCT rest)
    FROM (SELECT id, row(*COLUMNS(* EXCLUDE id)) AS rest FROM destination_media)
    UNION ALL
    SELECT 'destination_facilities', count(*), count(DISTINCT (id, rest)), count(DISTINCT rest)
    FROM (SELECT id, row(*COLUMNS(* EXCLUDE id)) AS rest FROM destination_facilities)
    UNION ALL
    SELECT 'destination_addresses', count(*), count(DISTINCT (id, rest)), count(DISTINCT rest)
    FROM (SELECT id, row(*COLUMNS(* EXCLUDE id)) AS rest FROM destination_addresses)
    UNION ALL
    SELECT 'users', count(*), count(DISTINCT (id, rest)), count(DISTINCT rest)
    FROM (SELECT id, row(*COLUMNS(* EXCLUDE id)) AS rest FROM users)
    UNION ALL
    SELECT 'routes', count(*), count(DISTINCT (id, rest)), count(DISTINCT rest)
    FROM (SELECT id, row(*COLUMNS(* EXCLUDE id)) AS rest FROM {{routes_without_nan}})
    UNION ALL
    SELECT 'route_details', count(*), count(DISTINCT (id, rest)), count(DISTINCT rest)
    FROM (SELECT id, row(*COLUMNS(* EXCLUDE id)) AS rest FROM {{route_details_without_nan}})
    UNION ALL
    SELECT 'destination_extracts', count(*), count(DISTINCT (id, rest)), count(DISTINCT rest)
    FROM (SELECT id, row(*COLUMNS(* EXCLUDE id)) AS rest FROM {{destination_extracts_without_nan}})
)
SELECT
    table_name, row_count,
    row_count - different AS duplicate_rows,
    row_count - different_without_id AS duplicates_without_id
FROM counts
