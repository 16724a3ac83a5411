-- The given trip records, each with its JSON document and the lengths of its lists.
SELECT *, len(speeding) AS speeding_count, len(bus_stops) AS stop_count,
    json_object(
        'dongleId', dongle_id, 'driverId', driver_id, 'busId', bus_id, 'driverPhoneId', driver_phone_id,
        'tripStartTime', trip_start_time, 'tripEndTime', trip_end_time, 'hardBrakes', hard_brakes,
        'speeding', speeding, 'busStops', [{'lat': stop.lat, 'long': stop.lon} FOR stop IN bus_stops],
        'fuelConsumed', fuel_consumed, 'distanceCovered', distance_covered)::VARCHAR AS document
FROM $1
