SELECT bus_id, min(event_ts) AS trip_start, max(event_ts) AS trip_end, count(*) AS pings,
    first([lat, lon] ORDER BY event_ts, event_id) AS origin,
    last([lat, lon] ORDER BY event_ts, event_id) AS destination,
    last(mileage ORDER BY event_ts, event_id) FILTER (mileage IS NOT NULL)
        - first(mileage ORDER BY event_ts, event_id) FILTER (mileage IS NOT NULL) AS odometer_km
FROM {{trip_pings}}
GROUP BY bus_id, trip_no
