WITH objects AS MATERIALIZED (
    SELECT * FROM ping_messages WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
), fields AS (
    SELECT queued_at, field.key AS json_key, field.type
    FROM objects, json_each(body) field
    QUALIFY row_number() OVER (PARTITION BY message_id, field.key ORDER BY field.id DESC) = 1
)
SELECT json_key,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
         ELSE lower(type) END AS json_type,
    json_key IN ('eventId', 'dongleId', 'driverId', 'busId', 'driverPhoneId', 'eventTime', 'eventType', 'lat', 'long',
                 'speed', 'heading', 'fuel', 'mileage', 'battery', 'gForce', 'speedChange') AS in_schema,
    count(*) AS messages, min(queued_at) AS first_at, max(queued_at) AS last_at
FROM fields
GROUP BY ALL
