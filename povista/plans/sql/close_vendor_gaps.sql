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
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_name ORDER BY vendor_score DESC, lead_time_days ASC, display_name ASC) AS INTEGER) AS vendor_rank FROM scored),
l AS (SELECT DISTINCT ON (line_id) * EXCLUDE (loaded_at) FROM order_lines ORDER BY line_id, loaded_at),
gaps AS (SELECT DISTINCT product_name FROM l WHERE upper(trim(order_status)) IN ('PENDING', 'PROCESSING', 'PENDING_PAYMENT')
         AND product_name IS NOT NULL AND product_name NOT IN (SELECT product_name FROM scored)),
named AS (SELECT g.product_name, min(s.product_name) AS matched_product FROM gaps g
          JOIN scored s ON lower(trim(g.product_name)) = lower(trim(s.product_name)) GROUP BY 1),
cat AS (SELECT g.product_name, arg_min(l.category_name, l.line_id) AS category FROM gaps g
        LEFT JOIN l ON l.product_name = g.product_name AND l.category_name IS NOT NULL
        WHERE g.product_name NOT IN (SELECT product_name FROM named) GROUP BY 1),
means AS (SELECT category, display_name, avg(vendor_score) AS score FROM scored WHERE category IS NOT NULL GROUP BY 1, 2),
best AS (SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY score DESC, display_name) AS INTEGER) AS place FROM means) WHERE place <= 3)
SELECT n.product_name, 'spelling' AS match, n.matched_product, r.vendor_rank, r.display_name AS vendor_name, r.vendor_score
FROM named n JOIN ranked r ON r.product_name = n.matched_product WHERE r.vendor_rank <= 3
UNION ALL
SELECT c.product_name, CASE WHEN b.place IS NOT NULL THEN 'category' END, NULL, b.place, b.display_name, b.score FROM cat c LEFT JOIN best b ON b.category = c.category
