SELECT * FROM {{routes_fact}}
