SELECT * FROM timetable JOIN {{placed_stops}} USING (stop_id) WHERE bus_id IS NOT NULL AND planned_at IS NOT NULL
