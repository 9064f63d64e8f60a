WITH l AS (SELECT DISTINCT ON (line_id) * EXCLUDE (loaded_at) FROM order_lines ORDER BY line_id, loaded_at),
s AS (SELECT line_id, upper(trim(order_status)) AS status FROM l),
p AS (SELECT line_id, status, false AS is_fallback FROM s WHERE status IN ('PENDING', 'PROCESSING', 'PENDING_PAYMENT'))
SELECT * FROM p
UNION ALL
SELECT * FROM (SELECT line_id, status, true AS is_fallback FROM s WHERE (SELECT count(*) FROM p) = 0 ORDER BY line_id LIMIT 50000)
