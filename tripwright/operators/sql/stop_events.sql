SELECT event_id, bus_id, event_time, lat, lon FROM {{segments}} WHERE filled = 0
