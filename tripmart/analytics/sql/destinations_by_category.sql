SELECT
    c.id AS category_id, c.name AS category, count(DISTINCT destinations_id) AS total_destinations
FROM categories c
LEFT JOIN {{destination_fact}} ON categories_id = c.id
GROUP BY ALL
