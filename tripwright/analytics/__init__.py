"""Reports on stops, timetables, safety, fuel, devices and the road network."""
