-- One record per trip of the given pings, listing the speeds that meet the given condition.
WITH journey_segments AS {{segments_of {{trip_numbers_of $1}} | bus_id, trip_no | event_id}}
SELECT * FROM {{trip_records_of journey_segments | bus_id, trip_no | $2}}
