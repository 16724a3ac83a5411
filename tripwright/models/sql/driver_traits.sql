SELECT driver_id, avg(speed) FILTER (speed > 0) AS mean_kph,
    count(*) FILTER (g_force < -0.5) / count(*) AS brake_share, count(*) FILTER (speed = 0) / count(*) AS stop_share
FROM {{distinct_pings}}
WHERE g_force IS NOT NULL AND speed BETWEEN 0 AND 150
GROUP BY driver_id
HAVING count(*) FILTER (speed > 0) >= 20
