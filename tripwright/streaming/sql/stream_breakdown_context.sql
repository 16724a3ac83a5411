SELECT ticket_id, t.bus_id, count(event_id) AS pings, count(*) FILTER (g_force < -0.5) AS hard_brakes,
    min(battery) AS min_battery, max(event_ts) AS last_ts,
    last(lat ORDER BY event_ts, event_id) AS lat, last(lon ORDER BY event_ts, event_id) AS lon
FROM breakdowns t
LEFT JOIN {{distinct_pings}} p ON p.bus_id = t.bus_id AND {{seconds event_ts | reported_at}} BETWEEN 0 AND 86400
GROUP BY ALL
