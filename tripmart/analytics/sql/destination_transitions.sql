SELECT
    from_id, to_id, count(*) AS moves, count(DISTINCT route_id) AS routes,
    count(*) / sum(count(*)) OVER (PARTITION BY from_id) AS share
FROM {{moves}}
GROUP BY from_id, to_id
