WITH numbered AS (
    SELECT *, count(*) FILTER (fuel != was.fuel) OVER (PARTITION BY bus_id ORDER BY seq) AS stretch
    FROM {{readings_of fuel IS NOT NULL AND mileage IS NOT NULL}}
)
SELECT first(event_id ORDER BY seq) AS first_event_id, bus_id, first(dongle_id ORDER BY seq) AS dongle_id, fuel,
    min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS readings,
    last(mileage ORDER BY seq) - first(mileage ORDER BY seq) AS km
FROM numbered
GROUP BY bus_id, stretch, fuel
HAVING km >= 20
