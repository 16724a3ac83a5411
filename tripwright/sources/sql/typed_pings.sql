SELECT * EXCLUDE (queue_partition, queued_at, body, corrupt) FROM {{decoded_messages}} WHERE NOT corrupt
