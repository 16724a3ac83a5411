SELECT * FROM {{trip_records_of {{segments}} | bus_id | filled IS NOT NULL}}
