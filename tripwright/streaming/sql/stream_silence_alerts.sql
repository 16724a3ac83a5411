SELECT event_id, bus_id, event_ts AS silent_from, lat, lon, speed
FROM {{segments_of {{timely_pings}} | bus_id | event_id}}
WHERE speed > 0 AND (seconds IS NULL OR seconds > 180)
