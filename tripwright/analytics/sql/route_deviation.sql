-- Works with the sides of the spherical triangle between a ping and a leg's two stops, in radians.
WITH legs AS (
    SELECT run_id, bus_id, stop_lat, stop_lon,
        lead(stop_lat, 1, stop_lat) OVER w AS to_lat, lead(stop_lon, 1, stop_lon) OVER w AS to_lon,
        min(planned_at) OVER (PARTITION BY run_id, bus_id) AS departs,
        max(planned_at) OVER (PARTITION BY run_id, bus_id) AS arrives
    FROM {{complete_calls}}
    WINDOW w AS (PARTITION BY run_id, bus_id ORDER BY stop_seq, call_id)
), triangles AS (
    SELECT run_id, bus_id, event_id,
        {{metres stop_lat | stop_lon | to_lat | to_lon}} / 6378100 AS leg,
        {{metres stop_lat | stop_lon | lat | lon}} / 6378100 AS from_start,
        {{metres to_lat | to_lon | lat | lon}} / 6378100 AS from_end,
        {{heading stop_lat | stop_lon | lat | lon}} - {{heading stop_lat | stop_lon | to_lat | to_lon}} AS angle
    FROM legs JOIN {{distinct_pings}} USING (bus_id)
    WHERE event_ts BETWEEN departs AND arrives
), deviations AS (
    SELECT run_id, bus_id, 6378100 * min(
        CASE WHEN leg > 0 AND atan2(sin(from_start) * cos(angle), cos(from_start)) BETWEEN 0 AND leg
             THEN abs(asin(sin(from_start) * sin(angle))) ELSE least(from_start, from_end) END) AS metres
    FROM triangles
    GROUP BY run_id, bus_id, event_id
)
SELECT run_id, bus_id, count(*) AS pings, count(*) FILTER (metres > 1000) AS off_route, max(metres) AS max_metres
FROM deviations
GROUP BY ALL
