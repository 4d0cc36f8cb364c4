WITH live AS (SELECT * FROM {{placed_destinations}} WHERE deleted_at IS NULL),
pairs AS (
    SELECT
        a.id AS destination_id, b.id AS other_id,
        2 * 6371 * asin(sqrt(
            pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
        )) AS distance_km
    FROM live a
    JOIN live b ON b.latitude BETWEEN a.latitude - 0.02 AND a.latitude + 0.02
    WHERE a.id <> b.id
)
SELECT
    destination_id,
    row_number() OVER (PARTITION BY destination_id ORDER BY distance_km, other_id)::INTEGER
        AS place,
    other_id, distance_km
FROM pairs
WHERE distance_km <= 2
QUALIFY place <= 3
