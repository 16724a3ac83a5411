SELECT event_id, bus_id, driver_id, event_ts, filled AS speed, zone_id, limit_kph
FROM {{pings_in_zones}}
WHERE isfinite(limit_kph)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY limit_kph, zone_id) = 1 AND filled > limit_kph
