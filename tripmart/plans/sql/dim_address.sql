SELECT a.id, p.name AS provinces, c.name AS cities, s.name AS subdistricts, street_name, postal_code
FROM destination_addresses a
JOIN lookups p ON p.kind = 'province' AND p.id = a.province_id
JOIN lookups c ON c.kind = 'city' AND c.id = a.city_id
JOIN lookups s ON s.kind = 'subdistrict' AND s.id = a.subdistrict_id
