WITH pool AS (SELECT lower(trim(vendor_name)) AS vendor_key, min(vendor_name) AS pool_name FROM vendor_pool GROUP BY 1 HAVING count(*) = 1),
keyed AS (SELECT o.*, lower(trim(o.vendor_name)) AS vendor_key, p.pool_name,
                 coalesce(p.pool_name, trim(o.vendor_name)) AS display_name
          FROM vendor_offers o LEFT JOIN pool p ON lower(trim(o.vendor_name)) = p.vendor_key),
inforce AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_name, vendor_key ORDER BY quoted_at DESC, offer_id DESC) AS rn,
           count(*) OVER (PARTITION BY product_name, vendor_key) AS quotes
    FROM keyed) WHERE rn = 1), scored AS (
    SELECT *, 7e-1 * (1 - (lead_time_days - min(lead_time_days) OVER w) / (max(lead_time_days) OVER w - min(lead_time_days) OVER w + 1e-9))
            + 3e-1 * (1 - (base_price_inr - min(base_price_inr) OVER w) / (max(base_price_inr) OVER w - min(base_price_inr) OVER w + 1e-9)) AS vendor_score
    FROM inforce WHERE lead_time_days IS NOT NULL AND base_price_inr IS NOT NULL
    WINDOW w AS (PARTITION BY product_name)),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_name ORDER BY vendor_score DESC, lead_time_days ASC, display_name ASC) AS INTEGER) AS vendor_rank FROM scored)
SELECT product_name, vendor_rank, display_name AS vendor_name, vendor_city, vendor_state, lead_time_days,
       base_price_inr, on_time_rate_pct, vendor_score
FROM ranked WHERE vendor_rank <= 3
