SELECT
    destinations_id, medias_id, facilities_id, address_id,
    d.name AS destination, c.name AS category, m.type AS media_type,
    f.name AS facility, a.provinces AS province,
    total_content_video, total_pendapatan
FROM {{destination_fact}}
JOIN destinations d ON d.id = destinations_id
JOIN categories c ON c.id = categories_id
JOIN destination_media m ON m.id = medias_id
LEFT JOIN {{dim_facilities}} f ON f.id = facilities_id
LEFT JOIN {{dim_address}} a ON a.id = address_id
