WITH marked AS (
    SELECT *, bus_id IS DISTINCT FROM lag(bus_id) OVER (PARTITION BY dongle_id ORDER BY event_ts, event_id) AS moved
    FROM {{distinct_pings}}
), numbered AS (
    SELECT *, count(*) FILTER (moved) OVER (PARTITION BY dongle_id ORDER BY event_ts, event_id) AS period_no FROM marked
)
SELECT dongle_id, period_no, bus_id, min(event_ts) AS valid_from,
    lead(min(event_ts)) OVER (PARTITION BY dongle_id ORDER BY period_no) AS valid_to,
    max(event_ts) AS last_seen_at, count(*) AS pings
FROM numbered
GROUP BY dongle_id, period_no, bus_id
