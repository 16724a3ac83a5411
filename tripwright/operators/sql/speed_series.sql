SELECT bus_id, speeding FROM {{bus_records}}
