SELECT trip_no, pings, dongle_id, driver_id, bus_id, driver_phone_id, trip_start_time, trip_end_time,
    hard_brakes, speeding, bus_stops, fuel_consumed, distance_covered
FROM {{journey_records_of {{distinct_pings}} | filled > 50}}
