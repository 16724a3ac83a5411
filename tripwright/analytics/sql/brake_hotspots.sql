WITH cells AS (
    SELECT floor(lat * 1000)::BIGINT AS cell_y, floor(lon * 1000)::BIGINT AS cell_x, count(*) AS pings,
        count(*) FILTER (g_force < -0.5) AS hard_brakes, count(DISTINCT bus_id) FILTER (g_force < -0.5) AS buses
    FROM {{distinct_pings}}
    GROUP BY cell_y, cell_x
    HAVING hard_brakes > 0
), summed AS (
    SELECT c.cell_y, c.cell_x, c.hard_brakes, sum(o.hard_brakes)::BIGINT AS nearby_brakes, c.buses, c.pings
    FROM cells c JOIN cells o ON abs(c.cell_y - o.cell_y) <= 1 AND abs(c.cell_x - o.cell_x) <= 1
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY nearby_brakes DESC, hard_brakes DESC, cell_y, cell_x))::INT AS place, *
FROM summed
QUALIFY place <= 100
