WITH fact AS {{destination_fact}}, stops AS {{routes_fact}},
visits AS (
    SELECT categories_id, user_id
    FROM stops JOIN (SELECT DISTINCT destinations_id, categories_id FROM fact) USING (destinations_id)
)
SELECT
    id AS category_id,
    name AS category,
    (SELECT count(*) FROM fact WHERE categories_id = c.id) AS fact_rows,
    (SELECT count(DISTINCT destinations_id) FROM fact WHERE categories_id = c.id) AS destinations,
    (SELECT count(*) FROM visits WHERE categories_id = c.id) AS stops,
    (SELECT count(DISTINCT user_id) FROM visits WHERE categories_id = c.id) AS travellers
FROM categories c
