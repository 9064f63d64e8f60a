WITH l AS (SELECT DISTINCT ON (line_id) * EXCLUDE (loaded_at) FROM order_lines ORDER BY line_id, loaded_at)
SELECT line_id, order_id, upper(trim(order_status)) AS order_status, coalesce(try_strptime(trim(order_date), '%m/%d/%Y %H:%M'), try_strptime(trim(order_date), '%m/%d/%Y')) AS order_date, product_name, category_name,
       order_item_quantity, (CASE WHEN CAST(sales AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE sales END) AS sales
FROM l
