WITH windows AS (
    SELECT call_id, count(event_ts) AS heard,
        min(event_ts) FILTER ({{metres lat | lon | stop_lat | stop_lon}} <= 50) AS arrived_at
    FROM {{complete_calls}} c
    LEFT JOIN {{distinct_pings}} p ON p.bus_id = c.bus_id AND abs({{seconds planned_at | event_ts}}) <= 900
    GROUP BY call_id
)
SELECT call_id, run_id, stop_id, bus_id,
    CASE WHEN heard IS NULL THEN 'incomplete' WHEN heard = 0 THEN 'no_signal'
         WHEN arrived_at IS NOT NULL THEN 'served' ELSE 'missed' END AS status,
    arrived_at, {{seconds planned_at | arrived_at}} AS delay_seconds
FROM timetable LEFT JOIN windows USING (call_id)
