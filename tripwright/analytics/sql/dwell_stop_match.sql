SELECT first_event_id, bus_id, start_ts, seconds, stop_id, stop_kind,
    {{metres lat | lon | stop_lat | stop_lon}} AS metres
FROM {{stop_dwells}} LEFT JOIN {{placed_stops}} ON {{metres lat | lon | stop_lat | stop_lon}} <= 50
QUALIFY row_number() OVER (PARTITION BY first_event_id ORDER BY metres, stop_id) = 1
