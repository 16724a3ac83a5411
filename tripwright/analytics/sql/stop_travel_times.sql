WITH legs AS (
    SELECT t.stop_id AS from_stop_id, lead(t.stop_id) OVER w AS to_stop_id,
        {{seconds arrived_at | lead(arrived_at) OVER w}} AS seconds,
        {{seconds planned_at | lead(planned_at) OVER w}} AS planned
    FROM timetable t JOIN {{timetable_adherence}} USING (call_id)
    WINDOW w AS (PARTITION BY t.run_id ORDER BY stop_seq, call_id)
)
SELECT from_stop_id, to_stop_id, count(*) AS legs, {{lower_quantile seconds | 50}} AS median_seconds,
    {{lower_quantile seconds | 90}} AS p90_seconds, avg(planned) AS planned_seconds
FROM legs
WHERE from_stop_id != to_stop_id AND seconds > 0
GROUP BY from_stop_id, to_stop_id
