UNPIVOT (
    SELECT
        count(*) AS "rows",
        (SELECT count(*) FROM {{raw_destination_fact}}) - count(*) AS duplicates_removed,
        count(*) - count(DISTINCT fact) AS duplicates_left,
        count(*) - count(COLUMNS('(.*)')) AS "missing_\1"
    FROM {{destination_fact}} fact
)
ON COLUMNS(*) INTO NAME measure VALUE amount
