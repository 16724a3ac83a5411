SELECT CASE grouping(depot_id, service_date) WHEN 0 THEN 'day' WHEN 1 THEN 'depot' ELSE 'fleet' END AS report_level,
    depot_id, service_date, count(*) AS trips, count(DISTINCT bus_id) AS buses,
    sum({{seconds trip_start | trip_end}}) / 3600 AS trip_hours,
    sum(if(odometer_km BETWEEN 0 AND 1000, odometer_km, 0)) AS km
FROM (SELECT *, {{utc_date trip_start}} AS service_date FROM {{trip_spans}}) LEFT JOIN buses USING (bus_id)
GROUP BY ROLLUP (depot_id, service_date)
HAVING count(*) > 0
