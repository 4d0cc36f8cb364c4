SELECT
    route_id,
    lag(destination_id) OVER (PARTITION BY route_id ORDER BY stop_order NULLS LAST, id) AS from_id,
    destination_id AS to_id,
    duration
FROM route_details
WHERE route_id IS NOT NULL AND destination_id IS NOT NULL
QUALIFY from_id <> to_id
