WITH pairs AS (
    SELECT
        l.*, d.id,
        2 * 6371 * asin(sqrt(
            pow(sin(radians(d.latitude - l.latitude) / 2), 2)
            + cos(radians(l.latitude)) * cos(radians(d.latitude))
            * pow(sin(radians(d.longitude - l.longitude) / 2), 2)
        )) AS km
    FROM {{collected_sites}} l
    LEFT JOIN {{placed_destinations}} d USING (name_key)
)
SELECT
    name_key, latitude, longitude, records,
    first(id ORDER BY km, id) FILTER (km <= 0.5) AS destination_id
FROM pairs
GROUP BY name_key, latitude, longitude, records
