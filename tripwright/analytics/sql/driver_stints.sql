WITH marked AS (
    SELECT *, lag(driver_id) OVER w = driver_id AND lag(seconds) OVER w <= 1800 AS continues
    FROM {{distinct_segments}}
    WINDOW w AS (PARTITION BY bus_id ORDER BY seq)
)
SELECT driver_id, bus_id, first(event_id ORDER BY seq) AS event_id, min(event_ts) AS began, max(event_ts) AS ended
FROM (SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY bus_id ORDER BY seq) AS stint FROM marked)
GROUP BY driver_id, bus_id, stint
