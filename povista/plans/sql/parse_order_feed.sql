WITH f AS (SELECT DISTINCT ON (file_name, line_no) * FROM order_feed ORDER BY file_name, line_no),
split AS (SELECT file_name, line_no, line_text,
                 list_transform(regexp_extract_all(line_text, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
                                lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                          THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS fields
          FROM f),
h AS (SELECT file_name,
             list_transform(fields, lambda n: lower(regexp_replace(regexp_replace(regexp_replace(trim(n),
                 '[^A-Za-z0-9_]', '_', 'g'), '_+', '_', 'g'), '^_+|_+$', '', 'g'))) AS names
      FROM split WHERE line_no = 1),
d AS (SELECT s.file_name, s.line_no, s.fields, h.names FROM split s JOIN h USING (file_name)
      WHERE s.line_no > 1 AND trim(s.line_text) <> '' AND len(s.fields) = len(h.names)),
r AS (SELECT file_name, line_no,
       trim(fields[coalesce(nullif(list_position(names, 'order_id'), 0))]) AS order_id,
       trim(fields[coalesce(nullif(list_position(names, 'order_date_dateorders'), 0), nullif(list_position(names, 'order_date'), 0))]) AS order_date,
       trim(fields[coalesce(nullif(list_position(names, 'order_status'), 0))]) AS order_status,
       trim(fields[coalesce(nullif(list_position(names, 'shipping_mode'), 0), nullif(list_position(names, 'shipment_mode'), 0))]) AS shipping_mode,
       trim(fields[coalesce(nullif(list_position(names, 'days_for_shipping_real'), 0))]) AS days_for_shipping_real,
       trim(fields[coalesce(nullif(list_position(names, 'days_for_shipment_scheduled'), 0))]) AS days_for_shipment_scheduled,
       trim(fields[coalesce(nullif(list_position(names, 'late_delivery_risk'), 0))]) AS late_delivery_risk,
       trim(fields[coalesce(nullif(list_position(names, 'category_name'), 0), nullif(list_position(names, 'product_category_name'), 0))]) AS category_name,
       trim(fields[coalesce(nullif(list_position(names, 'product_name'), 0))]) AS product_name,
       trim(fields[coalesce(nullif(list_position(names, 'order_item_quantity'), 0))]) AS order_item_quantity,
       trim(fields[coalesce(nullif(list_position(names, 'product_price'), 0))]) AS product_price,
       trim(fields[coalesce(nullif(list_position(names, 'sales'), 0), nullif(list_position(names, 'order_item_total'), 0))]) AS sales,
       trim(fields[coalesce(nullif(list_position(names, 'benefit_per_order'), 0))]) AS benefit_per_order,
       trim(fields[coalesce(nullif(list_position(names, 'customer_segment'), 0))]) AS customer_segment,
       trim(fields[coalesce(nullif(list_position(names, 'order_city'), 0))]) AS order_city,
       trim(fields[coalesce(nullif(list_position(names, 'order_country'), 0))]) AS order_country
      FROM d),
v AS (SELECT file_name, line_no,
       CASE WHEN order_id IN ('', 'NA') THEN NULL ELSE order_id END AS order_id,
       CASE WHEN order_date IN ('', 'NA') THEN NULL ELSE order_date END AS order_date,
       CASE WHEN order_status IN ('', 'NA') THEN NULL ELSE order_status END AS order_status,
       CASE WHEN shipping_mode IN ('', 'NA') THEN NULL ELSE shipping_mode END AS shipping_mode,
       CASE WHEN days_for_shipping_real IN ('', 'NA') THEN NULL ELSE days_for_shipping_real END AS days_for_shipping_real,
       CASE WHEN days_for_shipment_scheduled IN ('', 'NA') THEN NULL ELSE days_for_shipment_scheduled END AS days_for_shipment_scheduled,
       CASE WHEN late_delivery_risk IN ('', 'NA') THEN NULL ELSE late_delivery_risk END AS late_delivery_risk,
       CASE WHEN category_name IN ('', 'NA') THEN NULL ELSE category_name END AS category_name,
       CASE WHEN product_name IN ('', 'NA') THEN NULL ELSE product_name END AS product_name,
       CASE WHEN order_item_quantity IN ('', 'NA') THEN NULL ELSE order_item_quantity END AS order_item_quantity,
       CASE WHEN product_price IN ('', 'NA') THEN NULL ELSE product_price END AS product_price,
       CASE WHEN sales IN ('', 'NA') THEN NULL ELSE sales END AS sales,
       CASE WHEN benefit_per_order IN ('', 'NA') THEN NULL ELSE benefit_per_order END AS benefit_per_order,
       CASE WHEN customer_segment IN ('', 'NA') THEN NULL ELSE customer_segment END AS customer_segment,
       CASE WHEN order_city IN ('', 'NA') THEN NULL ELSE order_city END AS order_city,
       CASE WHEN order_country IN ('', 'NA') THEN NULL ELSE order_country END AS order_country
      FROM r)
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(order_id, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND TRY_CAST(order_id AS DECIMAL(38,10)) = floor(TRY_CAST(order_id AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(order_id AS DECIMAL(38,10)) AS BIGINT) END AS order_id,
       coalesce(try_strptime(trim(order_date), '%m/%d/%Y %H:%M'), try_strptime(trim(order_date), '%m/%d/%Y')) AS order_date,
       order_status AS order_status,
       shipping_mode AS shipping_mode,
       CASE WHEN regexp_full_match(days_for_shipping_real, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND TRY_CAST(days_for_shipping_real AS DECIMAL(38,10)) = floor(TRY_CAST(days_for_shipping_real AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(days_for_shipping_real AS DECIMAL(38,10)) AS INTEGER) END AS days_for_shipping_real,
       CASE WHEN regexp_full_match(days_for_shipment_scheduled, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND TRY_CAST(days_for_shipment_scheduled AS DECIMAL(38,10)) = floor(TRY_CAST(days_for_shipment_scheduled AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(days_for_shipment_scheduled AS DECIMAL(38,10)) AS INTEGER) END AS days_for_shipment_scheduled,
       CASE WHEN regexp_full_match(late_delivery_risk, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND TRY_CAST(late_delivery_risk AS DECIMAL(38,10)) = floor(TRY_CAST(late_delivery_risk AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(late_delivery_risk AS DECIMAL(38,10)) AS INTEGER) END AS late_delivery_risk,
       category_name AS category_name,
       product_name AS product_name,
       CASE WHEN regexp_full_match(order_item_quantity, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND TRY_CAST(order_item_quantity AS DECIMAL(38,10)) = floor(TRY_CAST(order_item_quantity AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(order_item_quantity AS DECIMAL(38,10)) AS INTEGER) END AS order_item_quantity,
       CASE WHEN regexp_full_match(product_price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(product_price AS DOUBLE) END AS product_price,
       CASE WHEN regexp_full_match(sales, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(sales AS DOUBLE) END AS sales,
       CASE WHEN regexp_full_match(benefit_per_order, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(benefit_per_order AS DOUBLE) END AS benefit_per_order,
       customer_segment AS customer_segment,
       order_city AS order_city,
       order_country AS order_country
FROM v
