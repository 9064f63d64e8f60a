WITH ev AS (SELECT DISTINCT ON (event_id) * FROM status_events ORDER BY event_id),
valid AS (SELECT line_id, event_time, event_id, upper(trim(new_status)) AS status FROM ev
          WHERE upper(trim(new_status)) IN ('COMPLETE', 'CLOSED', 'PENDING', 'PROCESSING', 'PENDING_PAYMENT', 'CANCELED', 'SUSPECTED_FRAUD')),
begun AS (SELECT * FROM (SELECT *, lag(status) OVER (PARTITION BY line_id ORDER BY event_time, event_id) AS last FROM valid)
          WHERE last IS DISTINCT FROM status),
stays AS (SELECT status, lead(status) OVER w AS next_status,
                 date_diff('microsecond', event_time, coalesce(lead(event_time) OVER w, (SELECT max(event_time) FROM valid))) / 36e8 AS hours
          FROM begun WINDOW w AS (PARTITION BY line_id ORDER BY event_time, event_id))
SELECT status, next_status, count(*) AS stays, quantile_cont(hours, 5e-1) AS median_hours, quantile_cont(hours, 9e-1) AS p90_hours, max(hours) AS max_hours
FROM stays WHERE status IN ('PENDING', 'PROCESSING', 'PENDING_PAYMENT') GROUP BY 1, 2
