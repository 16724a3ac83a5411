SELECT bus_id, trip_start_time, trip_end_time FROM {{bus_records}}
