SELECT first(event_id ORDER BY seq) AS first_event_id, bus_id, first(driver_id ORDER BY seq) AS driver_id,
    min(event_ts) AS start_ts, max(event_ts) AS end_ts, {{seconds min(event_ts) | max(event_ts)}} AS seconds,
    count(*) AS pings, first(lat ORDER BY seq) AS lat, first(lon ORDER BY seq) AS lon
FROM {{episodes_of filled = 0}}
GROUP BY bus_id, episode
