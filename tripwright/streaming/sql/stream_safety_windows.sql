SELECT driver_id, make_timestamptz((floor(epoch_us(event_ts) / 3e8)::BIGINT - back) * 300000000) AS window_start,
    count(*) AS pings, count(*) FILTER (g_force < -0.5) AS hard_brakes,
    count(*) FILTER (speed > 50) AS speeding_count, max(speed) AS top_speed
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM {{timely_pings}})
GROUP BY ALL
