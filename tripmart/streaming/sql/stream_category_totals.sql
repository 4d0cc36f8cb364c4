SELECT
    c.id AS category_id,
    count(d.id) AS destinations,
    coalesce(sum(visit_count), 0)::BIGINT AS visits,
    coalesce(sum(entry_price * visit_count) FILTER (entry_price::TEXT NOT LIKE '%nan'), 0)
        AS revenue
FROM categories c
LEFT JOIN {{current_destinations}} d ON d.category_id = c.id
GROUP BY c.id
