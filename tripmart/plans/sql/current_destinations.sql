SELECT * EXCLUDE (extracted_at)
FROM (
    SELECT * EXCLUDE (created_at, updated_at, deleted_at) FROM destinations
    UNION ALL BY NAME
    SELECT * EXCLUDE (created_at, updated_at, deleted_at) FROM destination_extracts
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC NULLS LAST) = 1
