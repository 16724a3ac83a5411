WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY bus_id) AS size
    FROM (SELECT DISTINCT bus_id, floor(lat * 500) AS y, floor(lon * 500) AS x FROM {{valid_pings}})
    QUALIFY size >= 10
)
SELECT a.bus_id AS bus_a, b.bus_id AS bus_b, count(*) AS shared_cells,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM cells a JOIN cells b USING (y, x)
WHERE a.bus_id < b.bus_id
GROUP BY a.bus_id, b.bus_id, a.size, b.size
HAVING similarity >= 0.5
