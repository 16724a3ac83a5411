SELECT event_id, bus_id, event_time, reject_reason FROM {{checked_pings}} WHERE message_id IS NULL
