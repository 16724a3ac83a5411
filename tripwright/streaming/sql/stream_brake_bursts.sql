WITH brakes AS (SELECT * FROM {{timely_pings}} WHERE g_force < -0.5)
SELECT b.event_id, b.driver_id, b.bus_id, b.event_ts, min(o.event_ts) AS first_ts, count(*) AS brakes
FROM brakes b JOIN brakes o ON o.driver_id = b.driver_id AND {{seconds o.event_ts | b.event_ts}} BETWEEN 0 AND 600
GROUP BY ALL
HAVING count(*) >= 2
