SELECT
    d.id AS destinations_id,
    c.id AS categories_id,
    m.id AS medias_id,
    f.facility_id AS facilities_id,
    a.id AS address_id,
    if(m.type = 'video', 1, 0) AS total_content_video,
    if(d.entry_price::TEXT LIKE '%nan', NULL, d.entry_price * d.visit_count) AS total_pendapatan
FROM destinations d
JOIN categories c ON c.id = d.category_id
JOIN destination_media m ON m.destination_id = d.id
LEFT JOIN destination_facilities f ON f.destination_id = d.id
LEFT JOIN destination_addresses a ON a.destination_id = d.id
