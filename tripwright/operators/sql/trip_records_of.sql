-- One trip record per group of the given segments, listing the speeds that meet the given condition.
SELECT $2,
    first(dongle_id ORDER BY seq) AS dongle_id,
    first(driver_id ORDER BY seq) AS driver_id,
    first(driver_phone_id ORDER BY seq) AS driver_phone_id,
    first(event_time ORDER BY seq) AS trip_start_time,
    last(event_time ORDER BY seq) AS trip_end_time,
    count(*) FILTER (g_force < -0.5) AS hard_brakes,
    coalesce(list({'time': event_time, 'speed': filled} ORDER BY seq) FILTER ($3), []) AS speeding,
    coalesce(list({'lat': lat, 'lon': lon} ORDER BY seq) FILTER (filled = 0), []) AS bus_stops,
    max(fuel) - min(fuel) AS fuel_consumed,
    CASE WHEN first(mileage ORDER BY seq) IS NULL AND last(mileage ORDER BY seq) IS NULL THEN NULL
         ELSE coalesce(last(mileage ORDER BY seq) - first(mileage ORDER BY seq), 0) END AS distance_covered,
    count(*) AS pings,
    min(event_ts) AS trip_start,
    max(event_ts) AS trip_end
FROM $1
GROUP BY $2
