WITH newest AS {{current_destinations}}
SELECT * FROM (WITH destinations AS (SELECT * FROM newest) SELECT * FROM {{destination_fact}})
