WITH l AS (SELECT DISTINCT ON (line_id) * EXCLUDE (loaded_at) FROM order_lines ORDER BY line_id, loaded_at), pool AS (SELECT lower(trim(vendor_name)) AS vendor_key, min(vendor_name) AS pool_name FROM vendor_pool GROUP BY 1 HAVING count(*) = 1),
keyed AS (SELECT o.*, lower(trim(o.vendor_name)) AS vendor_key, p.pool_name,
                 coalesce(p.pool_name, trim(o.vendor_name)) AS display_name
          FROM vendor_offers o LEFT JOIN pool p ON lower(trim(o.vendor_name)) = p.vendor_key),
inforce AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_name, vendor_key ORDER BY quoted_at DESC, offer_id DESC) AS rn,
           count(*) OVER (PARTITION BY product_name, vendor_key) AS quotes
    FROM keyed) WHERE rn = 1),
covered AS (SELECT DISTINCT product_name FROM inforce WHERE lead_time_days IS NOT NULL AND base_price_inr IS NOT NULL),
p AS (SELECT product_name, count(*) AS pending_lines, sum((CASE WHEN CAST(sales AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE sales END)) AS pending_value
      FROM l WHERE upper(trim(order_status)) IN ('PENDING', 'PROCESSING', 'PENDING_PAYMENT') AND product_name IS NOT NULL GROUP BY 1)
SELECT * FROM p WHERE product_name NOT IN (SELECT product_name FROM covered)
