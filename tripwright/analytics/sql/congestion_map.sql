WITH driving AS (
    SELECT floor(lat * 100)::BIGINT AS cell_y, floor(lon * 100)::BIGINT AS cell_x,
        hour(make_timestamp(epoch_us(event_ts)))::INT AS hour_of_day, filled
    FROM {{distinct_segments}}
    WHERE filled > 0 AND filled <= 150
), free AS (
    SELECT cell_y, cell_x, {{lower_quantile filled | 85}} AS free_kph FROM driving GROUP BY cell_y, cell_x
)
SELECT cell_y, cell_x, hour_of_day, count(*) AS pings, {{lower_quantile filled | 50}} AS median_kph, free_kph,
    median_kph / free_kph AS speed_ratio
FROM driving JOIN free USING (cell_y, cell_x)
GROUP BY cell_y, cell_x, hour_of_day, free_kph
