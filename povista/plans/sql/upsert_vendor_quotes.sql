WITH pool AS (SELECT lower(trim(vendor_name)) AS vendor_key, min(vendor_name) AS pool_name FROM vendor_pool GROUP BY 1 HAVING count(*) = 1),
keyed AS (SELECT o.*, lower(trim(o.vendor_name)) AS vendor_key, p.pool_name,
                 coalesce(p.pool_name, trim(o.vendor_name)) AS display_name
          FROM vendor_offers o LEFT JOIN pool p ON lower(trim(o.vendor_name)) = p.vendor_key),
inforce AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_name, vendor_key ORDER BY quoted_at DESC, offer_id DESC) AS rn,
           count(*) OVER (PARTITION BY product_name, vendor_key) AS quotes
    FROM keyed) WHERE rn = 1)
SELECT product_name, display_name AS vendor_name, offer_id, category, vendor_state, vendor_city, base_price_inr,
       lead_time_days, on_time_rate_pct, preference_rank, quoted_at, quotes
FROM inforce
