SELECT dongle_id, driver_id, bus_id, driver_phone_id, trip_start_time, trip_end_time,
    hard_brakes, speeding, bus_stops, fuel_consumed, distance_covered
FROM {{trip_records_of {{segments_of {{valid_messages}} | bus_id | message_id}} | bus_id | filled IS NOT NULL}}
