WITH texts AS (
    SELECT 'destination_extracts' AS table_name, column_name, text
    FROM destination_extracts UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (
            name, description, open_time, close_time, created_at, updated_at, deleted_at
        )
    )
    UNION ALL
    SELECT 'destination_addresses', column_name, text
    FROM destination_addresses UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (street_name, postal_code)
    )
    UNION ALL
    SELECT 'users', column_name, text
    FROM users UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (email, username, fullname, phone_number, gender, city, province)
    )
),
counts AS (
    SELECT table_name, column_name, count(parsed) AS valid
    FROM texts
    LEFT JOIN {{valid_times}} USING (text)
    GROUP BY ALL
),
text_columns AS (
    SELECT 'destination_extracts' AS table_name, * FROM (DESCRIBE destination_extracts)
    UNION ALL
    SELECT 'destination_addresses', * FROM (DESCRIBE destination_addresses)
    UNION ALL
    SELECT 'users', * FROM (DESCRIBE users)
)
SELECT
    table_name, column_name, row_count,
    coalesce(valid, 0) AS valid_count,
    valid_count = row_count AND row_count > 0 AS is_timestamp
FROM text_columns
JOIN {{source_null_profile}} USING (table_name, column_name)
LEFT JOIN counts USING (table_name, column_name)
WHERE column_type = 'VARCHAR'
