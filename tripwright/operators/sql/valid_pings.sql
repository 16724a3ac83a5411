SELECT * EXCLUDE (message_id, queue_partition, queued_at, body, corrupt, reject_reason)
FROM {{checked_pings}}
WHERE message_id IS NULL AND reject_reason IS NULL
