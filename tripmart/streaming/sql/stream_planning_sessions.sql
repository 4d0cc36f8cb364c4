WITH paused AS (
    SELECT
        user_id, created_at,
        created_at > lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at)
            + INTERVAL 30 MINUTE AS after_pause
    FROM routes
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
),
numbered AS (
    SELECT
        *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY created_at) AS number
    FROM paused
)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS routes
FROM numbered
GROUP BY user_id, number
