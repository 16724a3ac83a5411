WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM pings) UNPIVOT INCLUDE NULLS (text FOR field_name IN (COLUMNS(*)))
), fields AS (
    SELECT column_name AS field_name, if(column_type = 'DOUBLE', 'double', 'string') AS field_type FROM (DESCRIBE pings)
)
SELECT field_name, field_type,
    count(cells.field_name) AS records,
    count(cells.field_name) - count(text) AS null_count,
    count(*) FILTER (field_type = 'double' AND NOT isfinite(try_cast(text AS DOUBLE))) AS non_finite
FROM fields LEFT JOIN cells USING (field_name)
GROUP BY ALL
