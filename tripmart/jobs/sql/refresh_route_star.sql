-- Each list holds a table's number of rows, and then the nulls of each of its columns.
WITH measured (table_name, counts) AS (
    SELECT 'dim_destinations', list_value(*COLUMNS(*))
    FROM (SELECT count(*), count(*) - count(COLUMNS(*)) FROM {{dim_destinations}})
    UNION ALL
    SELECT 'dim_users', list_value(*COLUMNS(*))
    FROM (SELECT count(*), count(*) - count(COLUMNS(*)) FROM {{dim_users}})
    UNION ALL
    SELECT 'dim_routes', list_value(*COLUMNS(*))
    FROM (SELECT count(*), count(*) - count(COLUMNS(*)) FROM {{dim_routes}})
    UNION ALL
    SELECT 'dim_route_details', list_value(*COLUMNS(*))
    FROM (SELECT count(*), count(*) - count(COLUMNS(*)) FROM {{dim_route_details}})
    UNION ALL
    SELECT 'routes_fact', list_value(*COLUMNS(*))
    FROM (SELECT count(*), count(*) - count(COLUMNS(*)) FROM {{routes_fact}})
)
SELECT table_name, counts[1] AS row_count, list_sum(counts[2:])::BIGINT AS null_cells
FROM measured
