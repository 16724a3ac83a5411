SELECT event_id, bus_id, driver_id, event_ts, lat, lon, filled AS speed, s.speed IS NULL AS imputed
FROM {{segments_of {{timely_pings}} | bus_id | event_id}} s
WHERE filled > 50 AND (s.speed IS NOT NULL OR seconds <= 1800)
