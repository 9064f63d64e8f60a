WITH l AS (SELECT DISTINCT ON (line_id) * EXCLUDE (loaded_at) FROM order_lines ORDER BY line_id, loaded_at)
SELECT shipping_mode, avg(late_delivery_risk) * 100 AS late_pct, count(late_delivery_risk) AS flagged
FROM l WHERE shipping_mode IS NOT NULL GROUP BY 1
