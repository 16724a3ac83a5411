WITH levels AS (
    SELECT purchase_id, f.bus_id, litres, amount,
        last(fuel ORDER BY event_ts, event_id)
            FILTER ({{seconds event_ts | bought_at}} BETWEEN 600 AND 259200) AS fuel_before,
        first(fuel ORDER BY event_ts, event_id)
            FILTER ({{seconds bought_at | event_ts}} BETWEEN 0 AND 259200) AS fuel_after
    FROM fuel_purchases f LEFT JOIN {{distinct_pings}} p ON p.bus_id = f.bus_id AND fuel IS NOT NULL
    GROUP BY ALL
)
SELECT levels.*, (fuel_after - fuel_before) * tank_litres / 100 AS tank_gain,
    CASE WHEN tank_gain IS NULL OR (isfinite(litres) AND litres > 0) IS NOT TRUE THEN 'unknown'
         WHEN litres - tank_gain > 10 THEN 'excess' ELSE 'ok' END AS verdict
FROM levels LEFT JOIN {{tanks}} USING (bus_id)
