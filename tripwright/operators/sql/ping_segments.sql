SELECT bus_id, seq, event_id, event_ts, next_ts, next_lat, next_lon, metres, seconds, derived_kph FROM {{segments}}
