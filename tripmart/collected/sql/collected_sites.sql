SELECT lower(name) AS name_key, latitude, longitude, count(*) AS records
FROM {{typed_listings}}
WHERE name IS NOT NULL
    AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
GROUP BY ALL
