SELECT * EXCLUDE (file_name, record_no) FROM {{collected_records}}
