SELECT * EXCLUDE (body, corrupt, reject_reason)
FROM {{checked_pings}}
WHERE message_id IS NOT NULL AND reject_reason IS NULL
