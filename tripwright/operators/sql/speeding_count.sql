SELECT bus_id, count(*) FILTER (filled > 50) AS speeding_count, count(filled) AS speed_samples, max(filled) AS top_speed
FROM {{segments}}
GROUP BY bus_id
