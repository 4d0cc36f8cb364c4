SELECT * REPLACE (
    nullif(name, '') AS name,
    nullif(description, '') AS description,
    nullif(open_time, '') AS open_time,
    nullif(close_time, '') AS close_time
)
FROM {{dim_destinations}}
