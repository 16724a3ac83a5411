SELECT bus_id,
    last(event_id ORDER BY seq) AS event_id, max(event_ts) AS event_ts, last(driver_id ORDER BY seq) AS driver_id,
    last(lat ORDER BY seq) AS lat, last(lon ORDER BY seq) AS lon,
    last(speed ORDER BY seq) FILTER (speed IS NOT NULL) AS speed,
    last(fuel ORDER BY seq) FILTER (fuel IS NOT NULL) AS fuel,
    last(mileage ORDER BY seq) FILTER (mileage IS NOT NULL) AS mileage,
    last(battery ORDER BY seq) FILTER (battery IS NOT NULL) AS battery
FROM {{distinct_segments}}
GROUP BY bus_id
