WITH counted AS (
    SELECT
        c.id AS category_id, l.id AS facility_id, l.name AS facility,
        (
            SELECT count(DISTINCT d.id)
            FROM destinations d
            JOIN destination_facilities f ON f.destination_id = d.id
            WHERE d.category_id = c.id AND f.facility_id = l.id
        ) AS destinations,
        (SELECT count(*) FROM destinations d WHERE d.category_id = c.id) AS category_size
    FROM categories c, lookups l
    WHERE l.kind = 'facility'
)
SELECT * EXCLUDE (category_size), destinations / nullif(category_size, 0) AS share
FROM counted
