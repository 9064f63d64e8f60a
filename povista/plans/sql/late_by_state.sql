WITH l AS (SELECT DISTINCT ON (line_id) * EXCLUDE (loaded_at) FROM order_lines ORDER BY line_id, loaded_at)
SELECT order_country, round_even(avg(late_delivery_risk) * 100, 1) AS late_pct, count(*) AS lines
FROM l WHERE order_country IS NOT NULL GROUP BY 1
