WITH claims AS (
    SELECT *
    FROM (
        SELECT id, 'city', city_id, province_id FROM destination_addresses
        UNION ALL
        SELECT id, 'subdistrict', subdistrict_id, city_id FROM destination_addresses
    ) claim (address_id, level, area_id, parent_id)
    WHERE area_id IS NOT NULL AND parent_id IS NOT NULL
),
shares AS (
    SELECT
        level, area_id, parent_id AS usual_parent_id,
        count(*) / sum(count(*)) OVER (PARTITION BY level, area_id) AS share
    FROM claims
    GROUP BY level, area_id, parent_id
)
SELECT *
FROM claims
JOIN shares USING (level, area_id)
WHERE share > 0.5 AND parent_id <> usual_parent_id
