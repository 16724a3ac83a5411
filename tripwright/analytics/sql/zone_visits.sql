WITH marked AS (
    SELECT *, lag(seq) OVER w = seq - 1 AND lag(seconds) OVER w <= 1800 AS continues
    FROM {{pings_in_zones}}
    WINDOW w AS (PARTITION BY zone_id, bus_id ORDER BY seq)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY zone_id, bus_id ORDER BY seq) AS visit
    FROM marked
)
SELECT zone_id, first(event_id ORDER BY seq) AS first_event_id, bus_id, min(event_ts) AS entered_at,
    max(event_ts) AS last_seen_at, last(if(seconds <= 1800, next_ts, NULL) ORDER BY seq) AS left_at, count(*) AS pings
FROM numbered
GROUP BY zone_id, bus_id, visit
