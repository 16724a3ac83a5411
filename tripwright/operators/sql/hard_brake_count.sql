SELECT bus_id, hard_brakes FROM {{bus_records}}
