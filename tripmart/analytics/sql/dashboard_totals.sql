SELECT
    (SELECT count(*) FROM users) AS total_users,
    (SELECT count(*) FROM routes) AS total_routes,
    (SELECT count(*) FROM admins) AS total_admins,
    (SELECT count(*) FROM destination_media WHERE type = 'video') AS total_video_content,
    (SELECT count(*) FROM destinations) AS total_destinations
