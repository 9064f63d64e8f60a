WITH l AS (SELECT DISTINCT ON (line_id) * EXCLUDE (loaded_at) FROM order_lines ORDER BY line_id, loaded_at),
d AS (SELECT line_id, CAST((CASE WHEN CAST(product_price AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE product_price END) AS DECIMAL(18,6)) AS p, CAST(order_item_quantity AS DECIMAL(10,0)) AS q,
             CAST((CASE WHEN CAST(order_item_discount_rate AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE order_item_discount_rate END) AS DECIMAL(18,6)) AS d, CAST((CASE WHEN CAST(order_item_profit_ratio AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE order_item_profit_ratio END) AS DECIMAL(18,6)) AS r,
             (CASE WHEN CAST(sales AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE sales END) AS stored_sales, (CASE WHEN CAST(order_profit_per_order AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE order_profit_per_order END) AS stored_profit FROM l),
e AS (SELECT *, round(p * q * (1 - d), 2) AS es FROM d WHERE p IS NOT NULL AND q IS NOT NULL AND d IS NOT NULL AND r IS NOT NULL),
f AS (SELECT *, round(es * r, 2) AS ep FROM e)
SELECT line_id, stored_sales, CAST(es AS DOUBLE) AS expected_sales, stored_profit, CAST(ep AS DOUBLE) AS expected_profit
FROM f WHERE stored_sales IS NULL OR abs(CAST(stored_sales AS DECIMAL(18,6)) - es) > 0.01
          OR coalesce(abs(CAST(stored_profit AS DECIMAL(18,6)) - ep) > 0.01, false)
