WITH pool AS (SELECT lower(trim(vendor_name)) AS vendor_key, min(vendor_name) AS pool_name FROM vendor_pool GROUP BY 1 HAVING count(*) = 1),
keyed AS (SELECT o.*, lower(trim(o.vendor_name)) AS vendor_key, coalesce(p.pool_name, trim(o.vendor_name)) AS display_name
          FROM vendor_offers o LEFT JOIN pool p ON lower(trim(o.vendor_name)) = p.vendor_key),
g AS (SELECT product_name, vendor_key, count(*) AS quotes,
             arg_min(struct_pack(quoted_at, base_price_inr, lead_time_days), struct_pack(quoted_at, offer_id)) AS f,
             arg_max(struct_pack(quoted_at, base_price_inr, lead_time_days, display_name), struct_pack(quoted_at, offer_id)) AS l
      FROM keyed GROUP BY 1, 2)
SELECT product_name, l.display_name AS vendor_name, quotes, f.quoted_at AS first_quoted_at, l.quoted_at AS last_quoted_at,
       f.base_price_inr AS first_price, l.base_price_inr AS last_price,
       CASE WHEN f.base_price_inr <> 0 THEN (l.base_price_inr - f.base_price_inr) / f.base_price_inr * 100 END AS price_change_pct,
       l.lead_time_days - f.lead_time_days AS lead_time_change
FROM g
