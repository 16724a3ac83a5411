WITH RECURSIVE standing AS (
    SELECT bus_id, lat, lon, floor(lat * 10000)::BIGINT AS y, floor(lon * 10000)::BIGINT AS x
    FROM {{distinct_segments}}
    WHERE filled = 0
), busy AS (
    SELECT y, x FROM standing GROUP BY y, x HAVING count(*) >= 2
), reach AS (
    SELECT y, x, y AS to_y, x AS to_x FROM busy
    UNION
    SELECT reach.y, reach.x, busy.y, busy.x FROM reach JOIN busy ON abs(busy.y - to_y) <= 1 AND abs(busy.x - to_x) <= 1
), named AS (
    SELECT y, x, min([to_y, to_x]) AS name FROM reach GROUP BY y, x
)
SELECT name[1] AS cell_y, name[2] AS cell_x, count(DISTINCT (y, x)) AS cells, count(*) AS stops,
    count(DISTINCT bus_id) AS buses, avg(lat) AS lat, avg(lon) AS lon
FROM standing JOIN named USING (y, x)
GROUP BY name
