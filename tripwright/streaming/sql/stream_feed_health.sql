SELECT m.queue_partition, make_timestamptz(floor(epoch_us(m.queued_at) / 3e8)::BIGINT * 300000000) AS window_start,
    count(*) AS messages,
    count(*) FILTER (c.message_id IS NULL) AS blank,
    count(*) FILTER (reject_reason = 'corrupt_json') AS corrupt,
    count(*) FILTER (reject_reason != 'corrupt_json') AS invalid,
    count(*) FILTER (reject_reason IS NULL AND abs({{seconds event_ts | m.queued_at}}) > 600) AS untimely,
    count(*) FILTER (reject_reason IS NULL AND abs({{seconds event_ts | m.queued_at}}) <= 600) AS timely
FROM ping_messages m LEFT JOIN {{checked_pings}} c ON c.message_id = m.message_id
GROUP BY ALL
