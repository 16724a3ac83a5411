WITH stints AS {{driver_stints}}
SELECT driver_id, a.bus_id AS bus_a, b.bus_id AS bus_b, a.event_id AS event_a, b.event_id AS event_b,
    greatest(a.began, b.began) AS overlap_start, least(a.ended, b.ended) AS overlap_end
FROM stints a JOIN stints b USING (driver_id)
WHERE a.bus_id < b.bus_id AND overlap_start < overlap_end
