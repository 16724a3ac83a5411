-- The stored pings and the decoded messages, each with the instant of its time text.
WITH both_inputs AS (
    SELECT *, false AS corrupt FROM pings
    UNION ALL BY NAME
    SELECT * FROM {{decoded_messages}}
), parts AS (
    SELECT *, regexp_extract(
        event_time,
        '^(\d{4}-\d\d-\d\d)(?:T([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d{1,9}))?)?'
            || '(?:Z|([+-])(\d\d):?([0-5]\d))?)?$',
        ['day', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m']) AS t
    FROM both_inputs
), zoned AS (
    SELECT *, ('0' || t.zone_h)::INT * 60 + ('0' || t.zone_m)::INT AS zone FROM parts
)
SELECT * EXCLUDE (t, zone),
    CASE WHEN zone <= 18 * 60 THEN make_timestamptz(1000 * (
        epoch_ms(try_cast(t.day AS DATE))
        + (('0' || t.h)::INT * 60 + ('0' || t.m)::INT - if(t.sign = '-', -zone, zone)) * 60000
        + ('0' || t.s)::INT * 1000 + rpad(t.fraction, 3, '0')::INT)) END AS event_ts
FROM zoned
