WITH drivers AS (
    SELECT driver_id, count(*) AS pings, count(DISTINCT bus_id) AS buses,
        count(*) FILTER (g_force < -0.5) AS hard_brakes, count(*) FILTER (filled > 50) AS speeding_count,
        coalesce(sum(metres) FILTER (seconds <= 1800 AND metres <= 50 + 40 * seconds), 0) / 1000 AS km,
        if(km >= 1, 100 * hard_brakes / km, NULL) AS brakes_per_100km
    FROM {{distinct_segments}}
    GROUP BY driver_id
)
SELECT *, if(km >= 1, rank() OVER (ORDER BY brakes_per_100km DESC NULLS LAST), NULL) AS risk_rank FROM drivers
