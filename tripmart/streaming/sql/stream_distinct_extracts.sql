SELECT DISTINCT
    id, extracted_at, name,
    if(entry_price::TEXT LIKE '%nan', NULL, entry_price) AS entry_price,
    visit_count
FROM destination_extracts
