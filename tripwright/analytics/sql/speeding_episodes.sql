SELECT first(event_id ORDER BY seq) AS first_event_id, bus_id, first(driver_id ORDER BY seq) AS driver_id,
    min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS pings,
    max(filled) AS top_speed, avg(filled) AS mean_speed
FROM {{episodes_of filled > 50}}
GROUP BY bus_id, episode
