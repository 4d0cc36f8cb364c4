SELECT
    date_trunc('hour', created_at) AS hour_start,
    count(*) AS routes,
    count(DISTINCT user_id) AS users,
    coalesce(sum(if(price::TEXT LIKE '%nan', NULL, price)), 0) AS total_price
FROM routes
WHERE created_at IS NOT NULL
GROUP BY hour_start
