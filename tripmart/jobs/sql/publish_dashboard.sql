WITH growth AS (SELECT *, printf('%04d-%02d', tahun, month) AS item FROM {{monthly_user_growth}})
SELECT metric, 'all' AS item, amount
FROM (UNPIVOT {{dashboard_totals}} ON COLUMNS(*) INTO NAME metric VALUE amount)
UNION ALL
SELECT 'category_destinations', category_id::VARCHAR, total_destinations
FROM {{destinations_by_category}}
UNION ALL
SELECT 'user_routes', user_id::VARCHAR, count(*) FROM {{user_routes}} GROUP BY user_id
UNION ALL
SELECT 'new_users', item, new_users FROM growth
UNION ALL
SELECT 'users_to_date', item, total_users FROM growth
