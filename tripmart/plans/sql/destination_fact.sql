SELECT DISTINCT * FROM {{raw_destination_fact}}
