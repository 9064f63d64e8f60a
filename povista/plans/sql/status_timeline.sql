WITH ev AS (SELECT DISTINCT ON (event_id) * FROM status_events WHERE new_status IS NOT NULL ORDER BY event_id)
SELECT line_id, list(upper(trim(new_status)) ORDER BY event_time, event_id) AS statuses, min(event_time) AS first_time,
       max(event_time) AS last_time, CAST(count(*) AS INTEGER) AS changes
FROM ev GROUP BY line_id
