SELECT bus_id, sum(mileage - was.mileage) AS km, sum(was.fuel - fuel) AS fuel_points,
    fuel_points * tank_litres / 100 AS litres, 100 * litres / nullif(km, 0) AS litres_per_100km
FROM {{readings_of fuel IS NOT NULL AND mileage IS NOT NULL}} LEFT JOIN {{tanks}} USING (bus_id)
WHERE fuel - was.fuel < 5 AND mileage - was.mileage BETWEEN 0 AND 50
GROUP BY bus_id, tank_litres
