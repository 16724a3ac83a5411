-- The stored pings, which have no message id, and the decoded messages, each with its reject reason.
SELECT *,
    CASE WHEN corrupt THEN 'corrupt_json'
         WHEN event_id IS NULL OR dongle_id IS NULL OR driver_id IS NULL OR bus_id IS NULL
              OR event_time IS NULL OR lat IS NULL OR lon IS NULL OR event_type IS NULL THEN 'missing_required'
         WHEN event_ts IS NULL THEN 'bad_time'
         WHEN NOT (isfinite(lat) AND isfinite(lon) AND isfinite(speed) AND isfinite(heading) AND isfinite(fuel)
              AND isfinite(mileage) AND isfinite(battery) AND isfinite(g_force) AND isfinite(speed_change))
              THEN 'non_finite'
         WHEN event_type != 'location' THEN 'bad_event_type'
         WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'bad_position' END AS reject_reason
FROM {{timed_pings}}
