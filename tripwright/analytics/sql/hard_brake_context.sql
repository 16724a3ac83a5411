WITH events AS (FROM {{distinct_pings}}), around AS (
    SELECT b.event_id, b.bus_id, b.event_ts, b.g_force, o.speed, {{seconds b.event_ts | o.event_ts}} AS later
    FROM events b JOIN events o USING (bus_id)
    WHERE b.g_force < -0.5 AND abs(later) <= 60
)
SELECT event_id, bus_id, event_ts, g_force,
    max(speed) FILTER (later < 0) AS speed_before,
    min(speed) FILTER (later > 0) AS speed_after,
    min(later) FILTER (later > 0 AND speed = 0) AS seconds_to_stop
FROM around
GROUP BY ALL
