SELECT event_id, event_time, event_ts FROM {{timed_pings}} WHERE message_id IS NULL
