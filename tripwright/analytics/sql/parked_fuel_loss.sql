SELECT event_id, bus_id, was.driver_id AS driver_id, was.event_ts AS parked_at, event_ts AS resumed_at,
    was.lat AS lat, was.lon AS lon, was.fuel - fuel AS points_lost
FROM {{readings_of fuel IS NOT NULL AND mileage IS NOT NULL}}
WHERE {{seconds was.event_ts | event_ts}} > 1800 AND abs(mileage - was.mileage) <= 0.5 AND was.fuel - fuel >= 5
