SELECT bus_id, seq, event_id, metres FROM {{segments}} WHERE next_ts IS NOT NULL
