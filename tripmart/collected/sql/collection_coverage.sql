WITH provinces AS (SELECT * FROM lookups WHERE kind = 'province'),
collected AS (
    SELECT
        (SELECT min(id) FROM provinces p WHERE lower(trim(p.name, ' ')) = lower(trim(r.province, ' ')))
            AS province_id,
        (SELECT min(id) FROM categories c WHERE lower(trim(c.name, ' ')) = lower(trim(r.category, ' ')))
            AS category_id,
        nullif(lower(trim(r.name, ' ')), '') AS name_key,
        modified_at
    FROM {{collected_records}} r
    JOIN collected_files USING (file_name)
),
catalogued AS (
    SELECT DISTINCT d.id, province_id, category_id, lower(trim(name, ' ')) AS name_key
    FROM destinations d
    JOIN destination_addresses a ON a.destination_id = d.id
    WHERE deleted_at IS NULL
),
cells AS (SELECT p.id AS province_id, c.id AS category_id FROM provinces p, categories c)
SELECT
    province_id, category_id,
    count(modified_at) AS records,
    count(DISTINCT name_key) AS collected_names,
    max(modified_at) AS last_collected_at,
    (
        SELECT count(*) FROM catalogued d
        WHERE d.province_id = cells.province_id AND d.category_id = cells.category_id
    ) AS destinations,
    count(DISTINCT name_key) FILTER (borne IS NULL) AS uncatalogued_names
FROM cells
LEFT JOIN collected USING (province_id, category_id)
LEFT JOIN (SELECT DISTINCT * EXCLUDE (id), true AS borne FROM catalogued)
    USING (province_id, category_id, name_key)
GROUP BY cells.province_id, cells.category_id
