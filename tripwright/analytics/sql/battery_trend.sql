WITH days AS (
    SELECT bus_id, {{utc_date event_ts}} AS day, {{lower_quantile battery | 50}} AS volts
    FROM {{distinct_pings}}
    WHERE battery IS NOT NULL
    GROUP BY bus_id, day
), slopes AS (
    SELECT bus_id, {{lower_quantile (b.volts - a.volts) / (b.day - a.day) | 50}} AS volts_per_day
    FROM days a JOIN days b USING (bus_id)
    WHERE a.day < b.day
    GROUP BY bus_id
)
SELECT bus_id, count(*) AS days_seen, last(volts ORDER BY day) AS latest_volts, min(volts) AS lowest_volts,
    volts_per_day
FROM days LEFT JOIN slopes USING (bus_id)
GROUP BY ALL
