-- Each list holds a table's number of rows, and then the nulls of each of its columns.
WITH measured (table_name, counts) AS (
    SELECT 'dim_destinations', list_value(*COLUMNS(*))
    FROM (SELECT count(*), count(*) - count(COLUMNS(*)) FROM {{dim_destinations}})
    UNION ALL
    SELECT 'dim_categories', list_value(*COLUMNS(*))
    FROM (SELECT count(*), count(*) - count(COLUMNS(*)) FROM {{dim_categories}})
    UNION ALL
    SELECT 'dim_medias', list_value(*COLUMNS(*))
    FROM (SELECT count(*), count(*) - count(COLUMNS(*)) FROM {{dim_medias}})
    UNION ALL
    SELECT 'dim_facilities', list_value(*COLUMNS(*))
    FROM (SELECT count(*), count(*) - count(COLUMNS(*)) FROM {{dim_facilities}})
    UNION ALL
    SELECT 'dim_address', list_value(*COLUMNS(*))
    FROM (SELECT count(*), count(*) - count(COLUMNS(*)) FROM {{dim_address}})
    UNION ALL
    SELECT 'admins', list_value(*COLUMNS(*))
    FROM (SELECT count(*), count(*) - count(COLUMNS(*)) FROM admins)
    UNION ALL
    SELECT 'destination_fact', list_value(*COLUMNS(*))
    FROM (SELECT count(*), count(*) - count(COLUMNS(*)) FROM {{destination_fact}})
)
SELECT table_name, counts[1] AS row_count, list_sum(counts[2:])::BIGINT AS null_cells
FROM measured
