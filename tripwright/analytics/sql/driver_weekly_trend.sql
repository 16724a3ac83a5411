WITH days AS (
    SELECT driver_id, {{utc_date event_ts}} AS service_date, count(*) AS readings,
        count(*) FILTER (g_force < -0.5) AS hard_brakes
    FROM {{distinct_pings}}
    WHERE g_force IS NOT NULL
    GROUP BY ALL
)
SELECT d.driver_id, d.service_date, d.readings, d.hard_brakes,
    (sum(o.readings) FILTER (d.service_date - o.service_date <= 6))::BIGINT AS week_readings,
    (sum(o.hard_brakes) FILTER (d.service_date - o.service_date <= 6))::BIGINT AS week_brakes,
    1000 * week_brakes / week_readings AS week_rate,
    1000 * sum(o.hard_brakes) FILTER (d.service_date - o.service_date > 6)
        / sum(o.readings) FILTER (d.service_date - o.service_date > 6) AS previous_rate
FROM days d JOIN days o ON o.driver_id = d.driver_id AND d.service_date - o.service_date BETWEEN 0 AND 13
GROUP BY d.driver_id, d.service_date, d.readings, d.hard_brakes
