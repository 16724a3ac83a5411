SELECT {{utc_date event_ts}} AS event_date, bus_id, count(*) AS pings, count(message_id) AS inserted,
    min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM {{merged_events}}
GROUP BY ALL
