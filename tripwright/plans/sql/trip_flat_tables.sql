SELECT bus_id, dongle_id, driver_id, driver_phone_id, trip_start_time, trip_end_time, pings, hard_brakes,
    len(speeding) AS speed_samples, len(bus_stops) AS stop_count, fuel_consumed, distance_covered
FROM {{bus_records}}
