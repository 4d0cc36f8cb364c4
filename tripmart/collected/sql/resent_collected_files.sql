SELECT
    file_name, modified_at,
    octet_length(csv_bytes)::INTEGER AS bytes,
    first(file_name) OVER (PARTITION BY csv_bytes ORDER BY modified_at, file_name) AS original_file
FROM collected_files
WHERE bytes > 0
QUALIFY file_name <> original_file
