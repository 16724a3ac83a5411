SELECT stop_id, stop_kind, lat AS stop_lat, lon AS stop_lon FROM planned_stops WHERE abs(lat) <= 90 AND abs(lon) <= 180
