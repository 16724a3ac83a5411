SELECT call_id, delay_seconds, lag(delay_seconds) OVER (PARTITION BY t.run_id ORDER BY stop_seq) AS previous_delay
FROM timetable t JOIN {{timetable_adherence}} USING (call_id)
QUALIFY delay_seconds IS NOT NULL AND previous_delay IS NOT NULL AND planned_at >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
