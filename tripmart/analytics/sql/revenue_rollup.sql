SELECT
    ['province_category', 'province', 'category', 'total'][grouping(province_id, category_id) + 1]
        AS level,
    province_id, category_id,
    count(*) AS destinations,
    coalesce(sum(visit_count), 0)::BIGINT AS visits,
    coalesce(sum(entry_price * visit_count) FILTER (entry_price::TEXT NOT LIKE '%nan'), 0)
        AS revenue
FROM destinations d
LEFT JOIN {{first_addresses}} a ON a.destination_id = d.id
WHERE d.id IN (SELECT destinations_id FROM {{destination_fact}})
GROUP BY CUBE (province_id, category_id)
