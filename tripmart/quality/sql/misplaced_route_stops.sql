WITH readings AS (
    SELECT id, destination_id, false AS swapped, latitude, longitude FROM route_details
    UNION ALL
    SELECT id, destination_id, true, longitude, latitude FROM route_details
),
measured AS (
    SELECT
        s.id, s.destination_id, s.swapped, d.latitude, d.longitude,
        CASE WHEN abs(s.latitude) <= 90 AND abs(s.longitude) <= 180
            AND (s.latitude <> 0 OR s.longitude <> 0)
        THEN 2 * 6371 * asin(least(1, sqrt(
            pow(sin(radians(d.latitude - s.latitude) / 2), 2)
            + cos(radians(s.latitude)) * cos(radians(d.latitude))
            * pow(sin(radians(d.longitude - s.longitude) / 2), 2)
        ))) END AS km
    FROM readings s
    JOIN {{placed_destinations}} d ON d.id = s.destination_id
)
SELECT
    id AS route_details_id,
    destination_id,
    CASE
        WHEN bool_or(km <= 0.5) THEN 'swapped'
        WHEN count(km) FILTER (NOT swapped) = 0 THEN 'missing'
        ELSE 'elsewhere'
    END AS problem,
    latitude AS suggested_latitude,
    longitude AS suggested_longitude
FROM measured
GROUP BY id, destination_id, latitude, longitude
HAVING count(*) FILTER (NOT swapped AND km <= 0.5) = 0
