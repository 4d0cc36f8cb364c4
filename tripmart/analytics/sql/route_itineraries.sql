WITH stops AS (
    SELECT
        s.*, d.name,
        row_number() OVER travel AS place,
        s.visit_start < lag(s.visit_end) OVER travel AS clash
    FROM route_details s
    JOIN routes r ON r.id = s.route_id
    JOIN destinations d ON d.id = s.destination_id
    WINDOW travel AS (PARTITION BY s.route_id ORDER BY s.stop_order NULLS LAST, s.id)
)
SELECT
    route_id,
    list(destination_id ORDER BY place) AS destination_ids,
    list(name ORDER BY place)[1] AS first_stop,
    list(name ORDER BY place)[-1] AS last_stop,
    coalesce(sum(duration), 0)::BIGINT AS travel_seconds,
    count(*) FILTER (clash) AS clashes
FROM stops
GROUP BY route_id
