SELECT id, nullif(lower(trim(name, ' ')), '') AS name_key, latitude, longitude, deleted_at
FROM destinations
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
