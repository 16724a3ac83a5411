SELECT call_id, bus_id, stop_id, min(event_ts) AS arrived_at,
    {{seconds min(planned_at) | min(event_ts)}} AS delay_seconds
FROM {{complete_calls}} JOIN {{timely_pings}} USING (bus_id)
WHERE abs({{seconds planned_at | event_ts}}) <= 900 AND {{metres lat | lon | stop_lat | stop_lon}} <= 50
GROUP BY call_id, bus_id, stop_id
