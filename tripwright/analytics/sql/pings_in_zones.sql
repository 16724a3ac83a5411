-- Every ping with every proper zone whose outline an eastward ray from it crosses an odd number of times.
WITH edges AS (
    SELECT zone_id, limit_kph, unnest(corners) AS a, unnest(corners[2:] || corners[:1]) AS b
    FROM speed_zones
    WHERE len(corners) >= 3 AND list_bool_and([coalesce(isfinite(c.lat) AND isfinite(c.lon), false) FOR c IN corners])
)
SELECT zone_id, limit_kph, event_id, bus_id, driver_id, event_ts, seq, filled, next_ts, seconds
FROM {{distinct_segments}} JOIN edges ON lat >= least(a.lat, b.lat) AND lat < greatest(a.lat, b.lat)
WHERE lon < a.lon + (lat - a.lat) * (b.lon - a.lon) / (b.lat - a.lat)
GROUP BY ALL
HAVING count(*) % 2 = 1
