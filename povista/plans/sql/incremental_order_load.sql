WITH f AS (SELECT DISTINCT ON (line_id) * FROM order_lines ORDER BY line_id, loaded_at)
SELECT line_id, order_id, upper(trim(order_status)) AS order_status, coalesce(try_strptime(trim(order_date), '%m/%d/%Y %H:%M'), try_strptime(trim(order_date), '%m/%d/%Y')) AS order_date, shipping_mode,
       (CASE WHEN regexp_full_match(trim(days_for_shipping_real), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(days_for_shipping_real), '^[+-]?[0-9]+') AS INTEGER) END) AS days_for_shipping_real, days_for_shipment_scheduled, late_delivery_risk,
       category_name, product_name, order_item_quantity, (CASE WHEN CAST(product_price AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE product_price END) AS product_price, (CASE WHEN CAST(sales AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE sales END) AS sales,
       (CASE WHEN CAST(order_item_total AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE order_item_total END) AS order_item_total, (CASE WHEN CAST(benefit_per_order AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE benefit_per_order END) AS benefit_per_order,
       customer_segment, order_country, order_city,
       CAST((CASE WHEN regexp_full_match(trim(days_for_shipping_real), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(days_for_shipping_real), '^[+-]?[0-9]+') AS INTEGER) END) - days_for_shipment_scheduled AS INTEGER) AS shipping_delay_days,
       loaded_at AS first_loaded_at
FROM f
