WITH l AS (SELECT DISTINCT ON (line_id) * EXCLUDE (loaded_at) FROM order_lines ORDER BY line_id, loaded_at), ev AS (SELECT DISTINCT ON (event_id) * FROM status_events ORDER BY event_id),
valid AS (SELECT *, upper(trim(new_status)) AS status FROM ev WHERE upper(trim(new_status)) IN ('COMPLETE', 'CLOSED', 'PENDING', 'PROCESSING', 'PENDING_PAYMENT', 'CANCELED', 'SUSPECTED_FRAUD')),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY event_time DESC, event_id DESC) AS rn,
                              count(*) OVER (PARTITION BY line_id) AS valid_events FROM valid) WHERE rn = 1),
j AS (SELECT l.line_id, l.product_name, coalesce(w.status, upper(trim(l.order_status))) AS status,
             CASE WHEN w.status IS NOT NULL THEN w.event_time ELSE coalesce(try_strptime(trim(l.order_date), '%m/%d/%Y %H:%M'), try_strptime(trim(l.order_date), '%m/%d/%Y')) END AS last_change
      FROM l LEFT JOIN win w ON l.line_id = w.line_id),
k AS (SELECT *, CAST(CAST(trunc((epoch_us((SELECT max(event_time) FROM status_events)) - epoch_us(last_change)) / 86400000000) AS BIGINT) AS INTEGER) AS idle_days FROM j)
SELECT line_id, product_name, status, last_change, idle_days FROM k
WHERE status IN ('PENDING', 'PROCESSING', 'PENDING_PAYMENT') AND (last_change IS NULL OR idle_days >= 60)
