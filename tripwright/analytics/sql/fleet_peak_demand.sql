WITH trips AS (
    SELECT * FROM {{trip_spans}} JOIN buses USING (bus_id) WHERE depot_id IS NOT NULL
), departures AS (
    SELECT depot_id, t.trip_start, count(*) AS under_way
    FROM trips t JOIN trips o USING (depot_id)
    WHERE t.trip_start BETWEEN o.trip_start AND o.trip_end
    GROUP BY depot_id, t.bus_id, t.trip_start
)
SELECT depot_id, {{utc_date trip_start}} AS service_date, count(*) AS trips, max(under_way) AS peak_buses,
    first(trip_start ORDER BY under_way DESC, trip_start) AS peak_at
FROM departures
GROUP BY ALL
