-- A driver's time is cut wherever a stint begins or ends; each piece is either work or pause.
WITH stints AS {{driver_stints}}, moments AS (
    SELECT driver_id, moment, list(bus_id) AS bus_ids, lag(moment) OVER (PARTITION BY driver_id ORDER BY moment) AS since
    FROM (SELECT driver_id, bus_id, unnest([began, ended]) AS moment FROM stints)
    GROUP BY driver_id, moment
), pieces AS (
    SELECT *, if(working, lasting, 0) AS worked, if(working, 0, lasting) AS pause
    FROM (
        SELECT *, {{seconds since | moment}} AS lasting,
            EXISTS (FROM stints s WHERE s.driver_id = m.driver_id AND began <= since AND ended >= moment) AS working
        FROM moments m
    )
), numbered AS (
    SELECT *, count(*) FILTER (pause >= 32400) OVER w AS shift_no, count(*) FILTER (pause >= 2700) OVER w AS spell_no
    FROM pieces
    WINDOW w AS (PARTITION BY driver_id ORDER BY moment)
)
SELECT driver_id, min(moment) AS shift_start, max(moment) AS shift_end,
    len(list_distinct(flatten(list(bus_ids)))) AS buses, sum(worked) AS work_seconds,
    count(*) FILTER (pause >= 2700 AND pause < 32400) AS breaks, max(worked_in_spell) AS longest_work_seconds,
    max(pause) FILTER (pause >= 32400) AS rest_seconds
FROM (SELECT *, sum(worked) OVER (PARTITION BY driver_id, spell_no) AS worked_in_spell FROM numbered)
GROUP BY driver_id, shift_no
