WITH l AS (SELECT DISTINCT ON (line_id) * EXCLUDE (loaded_at) FROM order_lines ORDER BY line_id, loaded_at)
SELECT order_id, count(*) AS lines, CAST(sum(order_item_quantity) AS BIGINT) AS quantity, sum((CASE WHEN CAST(sales AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE sales END)) AS order_value,
       count(DISTINCT upper(trim(order_status))) AS statuses, count(DISTINCT product_name) AS products
FROM l GROUP BY order_id
