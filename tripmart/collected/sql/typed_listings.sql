SELECT
    file_name,
    record_no,
    nullif(trim(r.name, ' '), '') AS name,
    (SELECT min(id) FROM categories c WHERE lower(trim(c.name, ' ')) = lower(trim(r.category, ' ')))
        AS category_id,
    try_cast(regexp_extract(r.entry_price, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE)
        AS entry_price,
    try_cast(regexp_extract(latitude, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS latitude,
    try_cast(regexp_extract(longitude, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS longitude,
    r.entry_price AS price_text
FROM {{collected_records}} r
