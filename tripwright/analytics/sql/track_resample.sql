WITH moments AS (
    SELECT *, make_timestamptz((floor(epoch_us(event_ts) / 6e7)::BIGINT + unnest(range(7))) * 60000000) AS minute_ts
    FROM {{distinct_segments}}
), shares AS (
    SELECT *, {{seconds event_ts | minute_ts}} / seconds AS share, minute_ts > event_ts AS interpolated
    FROM moments
    WHERE coalesce(minute_ts < next_ts, true) AND (minute_ts = event_ts OR (minute_ts > event_ts AND seconds <= 300))
)
SELECT bus_id, minute_ts, if(interpolated, lat + (next_lat - lat) * share, lat) AS lat,
    if(interpolated, lon + (next_lon - lon) * share, lon) AS lon, interpolated
FROM shares
