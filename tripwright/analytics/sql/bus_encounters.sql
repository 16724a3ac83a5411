WITH positions AS (
    SELECT bus_id, lat, lon, make_timestamptz(floor(epoch_us(event_ts) / 6e7)::BIGINT * 60000000) AS minute
    FROM {{distinct_pings}}
    WHERE NOT (lat = 0 AND lon = 0)
    QUALIFY row_number() OVER (PARTITION BY bus_id, minute ORDER BY event_ts DESC, event_id DESC) = 1
)
SELECT {{utc_date minute}} AS service_date, a.bus_id AS bus_a, b.bus_id AS bus_b, count(*) AS minutes_together,
    min(minute) AS first_minute, min({{metres a.lat | a.lon | b.lat | b.lon}}) AS min_metres
FROM positions a JOIN positions b USING (minute)
WHERE a.bus_id < b.bus_id AND {{metres a.lat | a.lon | b.lat | b.lon}} <= 100
GROUP BY ALL
