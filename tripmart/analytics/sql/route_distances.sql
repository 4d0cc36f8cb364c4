WITH points AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY route_id ORDER BY is_stop, stop_order NULLS LAST, id)
            AS place
    FROM (
        SELECT route_id, true AS is_stop, stop_order, id, latitude, longitude FROM route_details
        UNION ALL
        SELECT id, false, NULL, NULL, start_latitude, start_longitude FROM routes
    )
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
),
legs AS (
    SELECT
        a.route_id,
        2 * 6371 * asin(sqrt(
            pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
        )) AS km
    FROM points a
    JOIN points b ON b.route_id = a.route_id AND b.place = a.place + 1
)
SELECT
    r.id AS route_id, count(km) AS legs, coalesce(sum(km), 0) AS distance_km,
    max(km) AS longest_leg_km
FROM routes r
LEFT JOIN legs ON legs.route_id = r.id
GROUP BY r.id
