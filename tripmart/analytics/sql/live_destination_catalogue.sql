SELECT
    d.id AS destination_id, d.name, c.name AS category, city.name AS city,
    coalesce((
        SELECT list(l.name ORDER BY l.id)
        FROM lookups l
        WHERE l.kind = 'facility' AND l.name IS NOT NULL AND l.id IN (
            SELECT facility_id FROM destination_facilities f WHERE f.destination_id = d.id
        )
    ), []) AS facilities,
    coalesce(m.media, 0) AS media,
    coalesce(m.videos, 0) AS videos
FROM destinations d
LEFT JOIN categories c ON c.id = d.category_id AND c.deleted_at IS NULL
LEFT JOIN {{first_addresses}} a ON a.destination_id = d.id
LEFT JOIN lookups city ON city.kind = 'city' AND city.id = a.city_id
LEFT JOIN (
    SELECT destination_id, count(*) AS media, count(*) FILTER (type = 'video') AS videos
    FROM destination_media
    WHERE deleted_at IS NULL
    GROUP BY ALL
) m ON m.destination_id = d.id
WHERE d.deleted_at IS NULL
