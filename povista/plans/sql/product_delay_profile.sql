WITH l AS (SELECT DISTINCT ON (line_id) * EXCLUDE (loaded_at) FROM order_lines ORDER BY line_id, loaded_at),
p AS (SELECT product_name, count(*) AS lines, avg(late_delivery_risk) * 100 AS late_pct,
             avg((CASE WHEN regexp_full_match(trim(days_for_shipping_real), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(days_for_shipping_real), '^[+-]?[0-9]+') AS INTEGER) END) - days_for_shipment_scheduled) AS avg_delay_days,
             count(*) FILTER (WHERE upper(trim(order_status)) IN ('PENDING', 'PROCESSING', 'PENDING_PAYMENT')) AS pending_lines
      FROM l WHERE product_name IS NOT NULL GROUP BY 1),
v AS (SELECT product_name, count(DISTINCT lower(trim(vendor_name))) AS vendors FROM vendor_offers GROUP BY 1)
SELECT p.*, coalesce(v.vendors, 0) AS vendors FROM p LEFT JOIN v USING (product_name)
