SELECT * FROM {{trip_numbers_of {{distinct_pings}}}}
