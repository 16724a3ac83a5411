SELECT bus_id, trip_start_time, document FROM {{documents_of {{bus_records}}}}
