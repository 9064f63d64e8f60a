WITH l AS (SELECT DISTINCT ON (line_id) * EXCLUDE (loaded_at) FROM order_lines ORDER BY line_id, loaded_at), shipping_mode_codes AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code, count(*) OVER () AS k
       FROM (SELECT DISTINCT coalesce(shipping_mode, '') AS v FROM l WHERE upper(trim(order_status)) IN ('COMPLETE', 'CLOSED', 'SUSPECTED_FRAUD', 'CANCELED'))), category_name_codes AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code, count(*) OVER () AS k
       FROM (SELECT DISTINCT coalesce(category_name, '') AS v FROM l WHERE upper(trim(order_status)) IN ('COMPLETE', 'CLOSED', 'SUSPECTED_FRAUD', 'CANCELED'))), customer_segment_codes AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code, count(*) OVER () AS k
       FROM (SELECT DISTINCT coalesce(customer_segment, '') AS v FROM l WHERE upper(trim(order_status)) IN ('COMPLETE', 'CLOSED', 'SUSPECTED_FRAUD', 'CANCELED'))), order_country_codes AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code, count(*) OVER () AS k
       FROM (SELECT DISTINCT coalesce(order_country, '') AS v FROM l WHERE upper(trim(order_status)) IN ('COMPLETE', 'CLOSED', 'SUSPECTED_FRAUD', 'CANCELED')))
SELECT l.line_id, coalesce((CASE WHEN CAST(CAST(l.days_for_shipment_scheduled AS DOUBLE) AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE CAST(l.days_for_shipment_scheduled AS DOUBLE) END), 0.0) AS days_for_shipment_scheduled,
       CAST(coalesce(CAST(trunc((epoch_us((SELECT max(coalesce(try_strptime(trim(order_date), '%m/%d/%Y %H:%M'), try_strptime(trim(order_date), '%m/%d/%Y'))) FROM order_lines)) - epoch_us(coalesce(try_strptime(trim(l.order_date), '%m/%d/%Y %H:%M'), try_strptime(trim(l.order_date), '%m/%d/%Y')))) / 86400000000) AS BIGINT), 0) AS DOUBLE) AS days_since_order,
       coalesce((CASE WHEN CAST(CAST(l.benefit_per_order AS DOUBLE) AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE CAST(l.benefit_per_order AS DOUBLE) END), 0.0) AS benefit_per_order, coalesce((CASE WHEN CAST(CAST(l.sales AS DOUBLE) AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE CAST(l.sales AS DOUBLE) END), 0.0) AS sales, coalesce((CASE WHEN CAST(CAST(l.order_item_quantity AS DOUBLE) AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE CAST(l.order_item_quantity AS DOUBLE) END), 0.0) AS order_item_quantity, coalesce((CASE WHEN CAST(CAST(l.order_item_discount_rate AS DOUBLE) AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE CAST(l.order_item_discount_rate AS DOUBLE) END), 0.0) AS order_item_discount_rate, coalesce((CASE WHEN CAST(CAST(l.order_item_profit_ratio AS DOUBLE) AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE CAST(l.order_item_profit_ratio AS DOUBLE) END), 0.0) AS order_item_profit_ratio, coalesce((CASE WHEN CAST(CAST(l.order_item_total AS DOUBLE) AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE CAST(l.order_item_total AS DOUBLE) END), 0.0) AS order_item_total, coalesce((CASE WHEN CAST(CAST(l.sales_per_customer AS DOUBLE) AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE CAST(l.sales_per_customer AS DOUBLE) END), 0.0) AS sales_per_customer, coalesce((CASE WHEN CAST(CAST(l.product_price AS DOUBLE) AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE CAST(l.product_price AS DOUBLE) END), 0.0) AS product_price, coalesce((CASE WHEN CAST(CAST(l.order_profit_per_order AS DOUBLE) AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE CAST(l.order_profit_per_order AS DOUBLE) END), 0.0) AS order_profit_per_order,
       CAST(coalesce(shipping_mode_codes.code, (SELECT max(k) FROM shipping_mode_codes)) AS INTEGER) AS shipping_mode_code, CAST(coalesce(category_name_codes.code, (SELECT max(k) FROM category_name_codes)) AS INTEGER) AS category_name_code, CAST(coalesce(customer_segment_codes.code, (SELECT max(k) FROM customer_segment_codes)) AS INTEGER) AS customer_segment_code, CAST(coalesce(order_country_codes.code, (SELECT max(k) FROM order_country_codes)) AS INTEGER) AS order_country_code
FROM l LEFT JOIN shipping_mode_codes ON coalesce(l.shipping_mode, '') = shipping_mode_codes.v LEFT JOIN category_name_codes ON coalesce(l.category_name, '') = category_name_codes.v LEFT JOIN customer_segment_codes ON coalesce(l.customer_segment, '') = customer_segment_codes.v LEFT JOIN order_country_codes ON coalesce(l.order_country, '') = order_country_codes.v
