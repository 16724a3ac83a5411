SELECT bus_id, distance_covered FROM {{bus_records}}
