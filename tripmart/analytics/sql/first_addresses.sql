SELECT * FROM destination_addresses
QUALIFY row_number() OVER (PARTITION BY destination_id ORDER BY id) = 1
