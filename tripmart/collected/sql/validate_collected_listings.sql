SELECT
    * EXCLUDE (record_no, price_text),
    CASE
        WHEN name IS NULL THEN 'no_name'
        WHEN category_id IS NULL THEN 'unknown_category'
        WHEN (abs(latitude) <= 90 AND abs(longitude) <= 180) IS NOT TRUE THEN 'bad_position'
        WHEN price_text IS NOT NULL AND (entry_price >= 0) IS NOT TRUE THEN 'bad_price'
        ELSE 'ok'
    END AS status
FROM {{typed_listings}}
