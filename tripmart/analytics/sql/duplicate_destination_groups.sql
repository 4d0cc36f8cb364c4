WITH RECURSIVE placed AS {{placed_destinations}},
links (a, b) AS (
    SELECT a.id, b.id
    FROM placed a
    JOIN placed b USING (name_key)
    WHERE 2 * 6371 * asin(sqrt(
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
    )) <= 0.5
),
reached (id, other) AS (
    SELECT id, id FROM destinations
    UNION
    SELECT reached.id, links.b FROM reached JOIN links ON links.a = reached.other
)
SELECT id AS destination_id, min(other) AS group_id, count(*) AS group_size
FROM reached
GROUP BY id
