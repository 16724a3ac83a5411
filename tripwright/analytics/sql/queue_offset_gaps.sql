SELECT queue_partition, queue_offset + 1 AS first_missing, (lead(queue_offset) OVER w) - 1 AS last_missing,
    last_missing - queue_offset AS missing, queued_at AS before_at, lead(queued_at) OVER w AS after_at
FROM ping_messages
WINDOW w AS (PARTITION BY queue_partition ORDER BY queue_offset, message_id)
QUALIFY missing > 0
