SELECT bus_id, seq, event_id, event_time, event_ts FROM {{segments}}
