SELECT
    file_name, count(*) AS records, count(name) AS named_records,
    count(entry_price) AS priced_records
FROM {{collected_records}}
GROUP BY file_name
