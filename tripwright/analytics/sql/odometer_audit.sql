WITH steps AS (
    SELECT *, lag(mileage IGNORE NULLS) OVER (PARTITION BY bus_id, trip_no ORDER BY seq) AS last_reading
    FROM {{segments_of {{trip_pings}} | bus_id, trip_no | event_id}}
)
SELECT bus_id, min(event_ts) AS trip_start,
    coalesce(sum(metres) FILTER (metres <= 50 + 40 * seconds), 0) / 1000 AS gps_km,
    count(*) FILTER (metres > 50 + 40 * seconds) AS skipped_steps,
    if(count(mileage) >= 2, arg_max(mileage, seq) - arg_min(mileage, seq), NULL) AS odometer_km,
    count(*) FILTER (mileage < last_reading) AS rollbacks,
    if(gps_km >= 1, odometer_km / gps_km, NULL) AS km_ratio
FROM steps
GROUP BY bus_id, trip_no
