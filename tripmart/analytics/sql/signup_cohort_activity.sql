WITH members AS (
    SELECT
        id, date_trunc('month', created_at)::DATE AS cohort,
        count(*) OVER (PARTITION BY cohort) AS cohort_users
    FROM users
),
activity AS (
    SELECT m.*, date_diff('month', cohort, r.created_at::DATE)::INTEGER AS months_since
    FROM members m
    JOIN routes r ON r.user_id = m.id
)
SELECT
    cohort, months_since, count(DISTINCT id) AS active_users, cohort_users,
    active_users / cohort_users AS share
FROM activity
WHERE months_since >= 0
GROUP BY cohort, months_since, cohort_users
