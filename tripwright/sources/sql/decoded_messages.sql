-- The messages that are not blank, with the 16 ping fields unless they are corrupt.
WITH lines AS (
    SELECT message_id, queue_partition, queued_at, regexp_replace(body, '[\r\n]', ' ', 'g') AS body
    FROM ping_messages
    WHERE regexp_matches(body, '[^ \t\r\n]')
), objects AS (
    SELECT *, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS object FROM lines
), judged AS (
    SELECT *,
        object IS NULL OR list_bool_or([
            coalesce(json_type(object, key), 'NULL') NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
                AND (object ->> key) NOT IN ('NaN', 'Infinity', '-Infinity')
            FOR key IN ['lat', 'long', 'speed', 'heading', 'fuel', 'mileage', 'battery', 'gForce', 'speedChange']
        ]) AS corrupt
    FROM objects
)
SELECT message_id, queue_partition, queued_at, body, corrupt,
    ping ->> 'eventId' AS event_id, ping ->> 'dongleId' AS dongle_id, ping ->> 'driverId' AS driver_id,
    ping ->> 'busId' AS bus_id, ping ->> 'driverPhoneId' AS driver_phone_id, ping ->> 'eventTime' AS event_time,
    (ping ->> 'lat')::DOUBLE AS lat, (ping ->> 'long')::DOUBLE AS lon, ping ->> 'eventType' AS event_type,
    (ping ->> 'speed')::DOUBLE AS speed, (ping ->> 'heading')::DOUBLE AS heading, (ping ->> 'fuel')::DOUBLE AS fuel,
    (ping ->> 'mileage')::DOUBLE AS mileage, (ping ->> 'battery')::DOUBLE AS battery,
    (ping ->> 'gForce')::DOUBLE AS g_force, (ping ->> 'speedChange')::DOUBLE AS speed_change
FROM (SELECT *, if(corrupt, NULL, object) AS ping FROM judged)
