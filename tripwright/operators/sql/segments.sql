SELECT * FROM {{segments_of {{valid_pings}} | bus_id | event_id}}
