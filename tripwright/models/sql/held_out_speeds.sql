SELECT event_id, bus_id, speed, least(coalesce(derived_kph, 0), 150) AS rule_kph
FROM {{distinct_segments}}
WHERE event_ts >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
