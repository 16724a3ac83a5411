SELECT bus_id, bus_stops FROM {{bus_records}}
