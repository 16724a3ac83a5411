WITH steps AS (SELECT *, lag(s) OVER (PARTITION BY bus_id ORDER BY seq) AS was FROM {{distinct_segments}} s)
SELECT event_id, bus_id, event_ts, lat, lon, was.metres AS metres_in, metres AS metres_out
FROM steps
WHERE was.metres > 50 + 40 * was.seconds AND metres > 50 + 40 * seconds
    AND {{metres was.lat | was.lon | next_lat | next_lon}} <= 50 + 40 * {{seconds was.event_ts | next_ts}}
