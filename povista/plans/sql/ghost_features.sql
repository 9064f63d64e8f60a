WITH l AS (SELECT DISTINCT ON (line_id) * EXCLUDE (loaded_at) FROM order_lines ORDER BY line_id, loaded_at),
cm AS (SELECT category_name, avg((CASE WHEN regexp_full_match(trim(days_for_shipping_real), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(days_for_shipping_real), '^[+-]?[0-9]+') AS INTEGER) END)) AS m FROM l WHERE (CASE WHEN regexp_full_match(trim(days_for_shipping_real), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(days_for_shipping_real), '^[+-]?[0-9]+') AS INTEGER) END) IS NOT NULL GROUP BY 1),
p AS (SELECT l.*, coalesce(cm.m, 7.0) AS lead,
             CAST(coalesce(CAST(trunc((epoch_us((SELECT max(coalesce(try_strptime(trim(order_date), '%m/%d/%Y %H:%M'), try_strptime(trim(order_date), '%m/%d/%Y'))) FROM order_lines)) - epoch_us(coalesce(try_strptime(trim(l.order_date), '%m/%d/%Y %H:%M'), try_strptime(trim(l.order_date), '%m/%d/%Y')))) / 86400000000) AS BIGINT), 0) AS DOUBLE) AS age
      FROM l LEFT JOIN cm ON l.category_name IS NOT DISTINCT FROM cm.category_name
      WHERE upper(trim(l.order_status)) IN ('PENDING', 'PROCESSING', 'PENDING_PAYMENT'))
SELECT line_id, age AS days_since_order, lead AS cat_avg_lead_time,
       coalesce((CASE WHEN CAST(sales AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE sales END), (CASE WHEN CAST(order_item_total AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE order_item_total END), 500.0) AS order_value,
       coalesce(CAST((CASE WHEN regexp_full_match(trim(days_for_shipping_real), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(days_for_shipping_real), '^[+-]?[0-9]+') AS INTEGER) END) - days_for_shipment_scheduled AS DOUBLE), 0.0) AS shipping_delay_days,
       coalesce((CASE WHEN CAST(benefit_per_order AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE benefit_per_order END), 0.0) AS benefit_per_order,
       least(greatest(age / CASE WHEN lead = 0 THEN 1 ELSE lead END, 0.0), 50.0) AS wait_ratio
FROM p
