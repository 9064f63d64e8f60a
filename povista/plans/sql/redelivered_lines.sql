SELECT line_id, count(*) AS deliveries, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(DISTINCT (order_id, order_status, order_date, shipping_mode, days_for_shipping_real, days_for_shipment_scheduled, late_delivery_risk, category_name, product_name, order_item_quantity, product_price, order_item_discount_rate, order_item_profit_ratio, order_item_total, sales, order_profit_per_order, benefit_per_order, sales_per_customer, customer_segment, order_country, order_city)) > 1 AS differing
FROM order_lines GROUP BY line_id HAVING count(*) > 1
