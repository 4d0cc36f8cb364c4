WITH visits AS (
    SELECT
        d.id,
        replace(open_time, '24:00', '00:00') || ':00' AS opens,
        replace(close_time, '24:00', '00:00') || ':00' AS closes,
        strftime(TIMESTAMP '2000-01-01' + to_seconds(visit_start), '%H:%M:%S') AS clock
    FROM destinations d
    JOIN route_details s ON s.destination_id = d.id
    WHERE visit_start IS NOT NULL
        AND regexp_full_match(open_time, '([01][0-9]|2[0-3]):[0-5][0-9]|24:00')
        AND regexp_full_match(close_time, '([01][0-9]|2[0-3]):[0-5][0-9]|24:00')
)
SELECT
    id AS destination_id,
    count(*) AS visits,
    count(*) FILTER (
        opens < closes AND (clock < opens OR clock >= closes)
        OR opens > closes AND clock >= closes AND clock < opens
    ) AS closed_visits
FROM visits
GROUP BY id
