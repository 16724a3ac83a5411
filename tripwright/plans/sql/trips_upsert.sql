SELECT bus_id, trip_start, now.trip_end, now.pings, now.hard_brakes,
    len(now.speeding) AS speeding_count, len(now.bus_stops) AS stop_count, now.fuel_consumed, now.distance_covered,
    CASE WHEN was.pings IS NULL THEN 'inserted'
         WHEN was.pings = now.pings THEN 'unchanged' ELSE 'updated' END AS outcome
FROM {{journey_records_of {{merged_events}} | filled > 50}} now
LEFT JOIN {{journey_records_of {{distinct_pings}} | filled > 50}} was USING (bus_id, trip_start)
