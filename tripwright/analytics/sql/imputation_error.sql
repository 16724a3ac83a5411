SELECT dongle_id, count(*) AS compared,
    {{lower_quantile abs(derived_kph - speed) | 50}} AS median_abs_error,
    {{lower_quantile derived_kph / speed | 50}} AS median_ratio,
    count(*) FILTER (abs(derived_kph - speed) <= 10) / count(*) AS close_share
FROM {{distinct_segments}}
WHERE speed > 0 AND seconds > 0 AND seconds <= 120
GROUP BY dongle_id
