SELECT id, name, url
FROM lookups
WHERE kind = 'facility' AND id IN (SELECT facility_id FROM destination_facilities)
