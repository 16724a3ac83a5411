SELECT bus_id, fuel_consumed FROM {{bus_records}}
