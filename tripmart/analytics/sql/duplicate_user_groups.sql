WITH RECURSIVE contacts AS (
    SELECT
        id, lower(trim(email, ' ')) AS email,
        regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone
    FROM users
),
links (a, b) AS (
    SELECT a.id, b.id FROM contacts a JOIN contacts b USING (email) WHERE email <> ''
    UNION
    SELECT a.id, b.id FROM contacts a JOIN contacts b USING (phone) WHERE trim(phone, '0') <> ''
),
reached (id, other) AS (
    SELECT id, id FROM users
    UNION
    SELECT reached.id, links.b FROM reached JOIN links ON links.a = reached.other
)
SELECT id AS user_id, min(other) AS group_id, count(*) AS group_size
FROM reached
GROUP BY id
