WITH ev AS (SELECT DISTINCT ON (event_id) * FROM status_events ORDER BY event_id),
valid AS (SELECT *, upper(trim(new_status)) AS status FROM ev WHERE upper(trim(new_status)) IN ('COMPLETE', 'CLOSED', 'PENDING', 'PROCESSING', 'PENDING_PAYMENT', 'CANCELED', 'SUSPECTED_FRAUD')),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY event_time DESC, event_id DESC) AS rn,
                              count(*) OVER (PARTITION BY line_id) AS valid_events FROM valid) WHERE rn = 1)
SELECT line_id, order_id, status, event_time AS status_time, valid_events FROM win
