WITH queued AS (
    SELECT *, event_id IN (SELECT event_id FROM {{valid_messages}}) AS was_queued
    FROM {{trip_numbers_of {{merged_events}}}}
), in_scope AS (
    SELECT * EXCLUDE (trip_no) FROM queued QUALIFY bool_or(was_queued) OVER (PARTITION BY bus_id, trip_no)
)
SELECT bus_id, trip_start_time,
    CASE WHEN held.document IS NULL THEN 'add' WHEN due.document IS NULL THEN 'withdraw' ELSE 'replace' END AS action,
    due.document, due.trip_end_time, due.hard_brakes, due.speeding_count, due.stop_count,
    due.fuel_consumed, due.distance_covered
FROM {{documents_of {{journey_records_of in_scope | filled > 50}}}} due
FULL JOIN {{queue_to_trips_service}} held USING (bus_id, trip_start_time)
WHERE due.document IS DISTINCT FROM held.document
