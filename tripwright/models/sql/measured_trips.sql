WITH placed AS (
    SELECT *, if(fuel IS NULL OR mileage IS NULL, NULL, row_number() OVER (ORDER BY event_ts, event_id)) AS place
    FROM {{trip_pings}} JOIN buses USING (bus_id)
)
SELECT bus_id, min(event_ts) AS trip_start, arg_max(mileage, place) - arg_min(mileage, place) AS km,
    (arg_min(fuel, place) - arg_max(fuel, place)) * tank_litres / 100 AS litres
FROM placed
GROUP BY bus_id, trip_no, tank_litres
HAVING km > 0 AND km <= 200 AND litres > 0 AND litres <= 200
