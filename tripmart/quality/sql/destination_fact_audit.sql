WITH counted AS (
    SELECT
        d.id AS destination_id,
        (SELECT count(*) FROM destination_media m WHERE m.destination_id = d.id) AS media,
        (SELECT count(DISTINCT [facility_id]) FROM destination_facilities f
            WHERE f.destination_id = d.id) AS facilities,
        (SELECT count(*) FROM destination_addresses a WHERE a.destination_id = d.id) AS addresses,
        EXISTS (SELECT 1 FROM categories c WHERE c.id = d.category_id) AS has_category
    FROM destinations d
),
built AS (SELECT destinations_id, count(*) AS fact_rows FROM {{destination_fact}} GROUP BY ALL)
SELECT
    destination_id, media, facilities, addresses,
    CASE WHEN NOT has_category THEN 'no_category' WHEN media = 0 THEN 'no_media' ELSE 'loaded' END
        AS status,
    coalesce(fact_rows, 0) AS fact_rows
FROM counted
LEFT JOIN built ON destinations_id = destination_id
