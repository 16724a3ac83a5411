SELECT message_id, * EXCLUDE (message_id, queue_partition, queued_at, body, corrupt)
FROM {{checked_pings}}
WHERE message_id IS NOT NULL
