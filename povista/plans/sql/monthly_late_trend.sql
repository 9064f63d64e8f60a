WITH l AS (SELECT DISTINCT ON (line_id) * EXCLUDE (loaded_at) FROM order_lines ORDER BY line_id, loaded_at),
m AS (SELECT CAST(date_trunc('month', coalesce(try_strptime(trim(order_date), '%m/%d/%Y %H:%M'), try_strptime(trim(order_date), '%m/%d/%Y'))) AS DATE) AS month, shipping_mode, late_delivery_risk FROM l)
SELECT month, shipping_mode, count(*) AS lines, count(late_delivery_risk) AS flagged,
       count(*) FILTER (WHERE late_delivery_risk = 1) AS late_lines,
       CASE WHEN count(late_delivery_risk) > 0
            THEN count(*) FILTER (WHERE late_delivery_risk = 1) / count(late_delivery_risk) * 100 END AS late_pct
FROM m WHERE month IS NOT NULL GROUP BY month, shipping_mode
