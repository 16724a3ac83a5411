-- The given pings, which hold no repeats, with the number of their trip.
SELECT * EXCLUDE (starts), (count(*) FILTER (starts) OVER (PARTITION BY bus_id ORDER BY event_ts, event_id)) AS trip_no
FROM (
    SELECT *, coalesce({{seconds lag(event_ts) OVER w | event_ts}} > 1800, true) AS starts
    FROM $1
    WINDOW w AS (PARTITION BY bus_id ORDER BY event_ts, event_id)
)
