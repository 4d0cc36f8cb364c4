WITH RECURSIVE named AS (
    SELECT kind, lower(trim(name, ' ')) AS name_key, min(id) AS id FROM lookups GROUP BY ALL
),
accepted AS MATERIALIZED (
    SELECT
        row_number() OVER (ORDER BY file_name, record_no) AS place, t.*, m.name_key,
        r.description, r.postal_code, r.video_url, r.facilities, p.id AS province_id
    FROM {{typed_listings}} t
    JOIN {{collected_records}} r USING (file_name, record_no)
    JOIN {{match_collected_listings}} m
        ON m.name_key = lower(t.name) AND m.latitude = t.latitude AND m.longitude = t.longitude
    LEFT JOIN named p ON p.kind = 'province' AND p.name_key = lower(trim(r.province, ' '))
    WHERE m.destination_id IS NULL AND t.name <> '-' AND category_id IS NOT NULL
        AND (price_text IS NULL OR t.entry_price >= 0)
),
links (a, b) AS MATERIALIZED (
    SELECT a.place, b.place
    FROM accepted a
    JOIN accepted b USING (name_key)
    WHERE 2 * 6371 * asin(sqrt(
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
    )) <= 0.5
),
reached (place, other) AS (
    SELECT place, place FROM accepted
    UNION
    SELECT place, b FROM reached JOIN links ON a = other
),
members AS (
    SELECT * FROM accepted JOIN (SELECT place, min(other) AS listing FROM reached GROUP BY place) USING (place)
),
offered AS (
    SELECT listing, list(DISTINCT id ORDER BY id) AS facility_ids
    FROM (SELECT listing, unnest(string_split(facilities, ',')) AS facility FROM members)
    JOIN named ON kind = 'facility' AND name_key = lower(trim(facility, ' '))
    GROUP BY listing
)
SELECT
    arg_min(COLUMNS(['file_name', 'record_no', 'name', 'category_id']), place),
    arg_min(description, place) AS description,
    arg_min(COLUMNS(['entry_price', 'latitude', 'longitude', 'province_id']), place),
    arg_min(postal_code, place) AS postal_code,
    coalesce(any_value(facility_ids), []) AS facility_ids,
    arg_min(video_url, place) AS video_url,
    count(*) AS records,
    bool_or(name_key IN (SELECT name_key FROM {{misspelt_listing_candidates}})) AS needs_review
FROM members
LEFT JOIN offered USING (listing)
GROUP BY listing
