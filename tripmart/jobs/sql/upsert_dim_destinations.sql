WITH newest AS {{current_destinations}},
first_load AS {{dim_destinations}},
merged AS (WITH destinations AS (SELECT * FROM newest) SELECT * FROM {{dim_destinations}})
SELECT
    merged.*,
    CASE
        WHEN first_load.id IS NULL THEN 'inserted'
        WHEN merged IS DISTINCT FROM first_load THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM merged
LEFT JOIN first_load ON first_load.id = merged.id
