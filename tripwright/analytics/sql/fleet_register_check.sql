SELECT coalesce(b.bus_id, p.bus_id) AS bus_id,
    CASE WHEN p.bus_id IS NULL THEN 'silent' WHEN b.bus_id IS NULL THEN 'unregistered' ELSE 'reporting' END AS status,
    depot_id, count(event_id) AS pings, count(DISTINCT {{utc_date event_ts}}) AS active_days,
    count(DISTINCT dongle_id) AS dongles, max(event_ts) AS last_ts
FROM buses b FULL JOIN {{distinct_pings}} p ON p.bus_id = b.bus_id
GROUP BY ALL
