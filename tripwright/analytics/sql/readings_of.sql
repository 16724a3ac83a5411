-- The pings that meet the given condition, each with the bus's previous one that does as `was`.
SELECT *, lag(p) OVER w AS was, row_number() OVER w AS seq
FROM {{distinct_pings}} p
WHERE $1
WINDOW w AS (PARTITION BY bus_id ORDER BY event_ts, event_id)
