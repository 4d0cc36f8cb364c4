-- The texts in a table "texts" that name a time: those that a parsed time prints back as.
SELECT text, parsed
FROM (SELECT DISTINCT text, try_cast(text AS TIMESTAMP) AS parsed FROM texts)
WHERE year(parsed) BETWEEN 1 AND 9999
    AND text IN (strftime(parsed, '%Y-%m-%d %H:%M:%S'), strftime(parsed, '%Y-%m-%d'))
