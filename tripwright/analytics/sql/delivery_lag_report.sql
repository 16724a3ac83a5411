WITH firsts AS (
    SELECT *, {{seconds event_ts | queued_at}} AS lag, count(*) OVER (PARTITION BY dongle_id, event_id) AS deliveries
    FROM {{valid_messages}}
    QUALIFY row_number() OVER (PARTITION BY dongle_id, event_id ORDER BY queued_at, message_id) = 1
), compared AS (
    SELECT *, max(event_ts) OVER (
        PARTITION BY dongle_id ORDER BY queued_at, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest
    FROM firsts
)
SELECT dongle_id, sum(deliveries)::BIGINT AS messages, sum(deliveries - 1)::BIGINT AS redelivered,
    count(*) FILTER (lag > 600) AS late, count(*) FILTER (event_ts < newest) AS out_of_order,
    {{lower_quantile lag | 50}} AS median_lag, max(lag) AS max_lag
FROM compared
GROUP BY dongle_id
