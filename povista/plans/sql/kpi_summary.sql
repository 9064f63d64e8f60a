WITH l AS (SELECT DISTINCT ON (line_id) * EXCLUDE (loaded_at) FROM order_lines ORDER BY line_id, loaded_at)
SELECT count(*) AS total_orders, count(*) FILTER (WHERE upper(trim(order_status)) IN ('PENDING', 'PROCESSING', 'PENDING_PAYMENT')) AS pending_orders,
       (SELECT count(DISTINCT lower(trim(vendor_name))) FROM vendor_offers) AS vendor_count,
       round(avg(late_delivery_risk) * 100, 1) AS late_pct
FROM l
