-- The pings that meet the given condition, with a number that an unbroken run of them shares.
SELECT * FROM (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY bus_id ORDER BY seq) AS episode
    FROM (
        SELECT *, lag(($1) AND seconds <= 1800) OVER (PARTITION BY bus_id ORDER BY seq) AS continues
        FROM {{distinct_segments}}
    )
)
WHERE $1
