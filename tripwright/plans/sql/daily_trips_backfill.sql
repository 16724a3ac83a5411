WITH dated AS (SELECT *, {{utc_date event_ts}} AS service_date FROM {{valid_pings}}),
day_segments AS {{segments_of dated | bus_id, service_date | event_id}}
SELECT service_date, bus_id, driver_id, trip_start_time, trip_end_time, hard_brakes,
    len(speeding) AS speed_samples, len(bus_stops) AS stop_count, fuel_consumed, distance_covered
FROM {{trip_records_of day_segments | bus_id, service_date | filled IS NOT NULL}}
