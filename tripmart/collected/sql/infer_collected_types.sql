SELECT
    column_name,
    count(*) FILTER (line = 0) AS files,
    count(content) AS filled,
    count(*) FILTER (
        NOT regexp_full_match(content, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    ) AS non_numeric,
    CASE
        WHEN non_numeric > 0 THEN 'string'
        WHEN bool_and(regexp_full_match(content, '[+-]?[0-9]{1,18}')) THEN 'bigint'
        ELSE 'double'
    END AS inferred_type
FROM (SELECT *, if(line > 0, trim(text, ' '), NULL) AS content FROM {{collected_cells}})
GROUP BY column_name
