SELECT event_id, bus_id, driver_id, event_ts, lat, lon, g_force FROM {{valid_pings}} WHERE g_force < -0.5
