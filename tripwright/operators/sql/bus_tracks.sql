SELECT bus_id, count(*) AS pings,
    list({'event_ts': event_ts, 'lat': lat, 'lon': lon, 'speed': speed} ORDER BY event_ts, event_id) AS track
FROM {{valid_pings}}
GROUP BY bus_id
