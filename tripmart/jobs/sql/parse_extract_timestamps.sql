WITH texts AS (
    SELECT unnest([created_at, updated_at, deleted_at]) AS text FROM destination_extracts
),
times AS {{valid_times}}
SELECT
    e.id, e.extracted_at, c.parsed AS created_at, u.parsed AS updated_at, d.parsed AS deleted_at,
    (
        list_count([e.created_at, e.updated_at, e.deleted_at])
        - list_count([c.parsed, u.parsed, d.parsed])
    )::INTEGER AS bad_fields
FROM destination_extracts e
LEFT JOIN times c ON c.text = e.created_at
LEFT JOIN times u ON u.text = e.updated_at
LEFT JOIN times d ON d.text = e.deleted_at
