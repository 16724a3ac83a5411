SELECT floor(origin[1] * 100)::BIGINT AS from_y, floor(origin[2] * 100)::BIGINT AS from_x,
    floor(destination[1] * 100)::BIGINT AS to_y, floor(destination[2] * 100)::BIGINT AS to_x,
    count(*) AS trips, count(DISTINCT bus_id) AS buses, avg({{seconds trip_start | trip_end}}) / 60 AS mean_minutes
FROM {{trip_spans}}
WHERE pings > 1
GROUP BY ALL
