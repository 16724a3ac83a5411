SELECT floor(lat * 1000)::BIGINT AS cell_y, floor(lon * 1000)::BIGINT AS cell_x, count(*) AS stops,
    (sum(count(*)) OVER ())::BIGINT AS total_stops
FROM {{valid_pings}}
WHERE speed = 0
GROUP BY cell_y, cell_x
QUALIFY stops * 500 >= total_stops
