SELECT event_id, bus_id, was.event_ts AS before_ts, event_ts AS after_ts, was.fuel AS fuel_before, fuel AS fuel_after,
    lat, lon, (fuel - was.fuel) * tank_litres / 100 AS litres
FROM {{readings_of fuel IS NOT NULL}} LEFT JOIN {{tanks}} USING (bus_id)
WHERE fuel - was.fuel >= 5
