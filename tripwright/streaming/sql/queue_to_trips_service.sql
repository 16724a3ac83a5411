SELECT bus_id, trip_start_time, document, trip_end_time, hard_brakes, speeding_count, stop_count,
    fuel_consumed, distance_covered
FROM {{documents_of {{journey_records_of {{timely_pings}} | filled > 50}}}}
