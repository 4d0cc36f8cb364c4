WITH hours AS (
    SELECT
        *, unnest(range(floor(visit_start / 3600)::BIGINT, ceil(visit_end / 3600)::BIGINT)) AS hour
    FROM route_details
    WHERE destination_id IS NOT NULL AND visit_start < visit_end
)
SELECT
    destination_id,
    ((hour % 24 + 24) % 24)::INTEGER AS hour_of_day,
    count(DISTINCT id) AS visits,
    sum(least(visit_end, (hour + 1) * 3600) - greatest(visit_start, hour * 3600))::BIGINT
        AS visit_seconds
FROM hours
GROUP BY ALL
