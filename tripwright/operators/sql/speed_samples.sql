SELECT event_id, bus_id, driver_id, event_time, filled AS speed, s.speed IS NULL AS imputed
FROM {{segments}} s
WHERE filled IS NOT NULL
