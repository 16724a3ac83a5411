-- Each of the given pings with its place in its bus's order and the step to the next ping of its group.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY bus_id ORDER BY event_ts, event_id, $3) AS seq FROM $1
), paired AS (
    SELECT *, lead(event_ts) OVER w AS next_ts, lead(lat) OVER w AS next_lat, lead(lon) OVER w AS next_lon
    FROM numbered
    WINDOW w AS (PARTITION BY $2 ORDER BY seq)
)
SELECT *,
    {{metres lat | lon | next_lat | next_lon}} AS metres,
    {{seconds event_ts | next_ts}} AS seconds,
    metres / nullif(seconds, 0) * 3.6 AS derived_kph,
    coalesce(speed, derived_kph) AS filled
FROM paired
