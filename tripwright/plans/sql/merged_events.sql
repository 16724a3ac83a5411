-- Every event of the archive and the queue once; the archive's copy wins, then the lowest message id.
SELECT * EXCLUDE (queue_partition, queued_at)
FROM (FROM {{valid_pings}} UNION ALL BY NAME FROM {{valid_messages}})
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY message_id NULLS FIRST) = 1
