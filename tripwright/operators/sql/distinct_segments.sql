SELECT * FROM {{segments_of {{distinct_pings}} | bus_id | event_id}}
