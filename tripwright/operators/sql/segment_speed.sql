SELECT bus_id, seq, event_id, seconds, derived_kph FROM {{segments}} WHERE next_ts IS NOT NULL
