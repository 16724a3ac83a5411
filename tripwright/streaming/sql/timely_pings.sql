SELECT * FROM {{valid_messages}}
WHERE abs({{seconds event_ts | queued_at}}) <= 600
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY message_id) = 1
