SELECT *, EXISTS (
    FROM breakdowns t WHERE t.bus_id = days.bus_id AND {{utc_date reported_at}} - service_date BETWEEN 1 AND 3
) AS broke_down
FROM (SELECT DISTINCT bus_id, {{utc_date event_ts}} AS service_date FROM {{valid_pings}}) days
WHERE service_date >= '2024-03-04'
