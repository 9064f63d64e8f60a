WITH l AS (SELECT DISTINCT ON (line_id) * EXCLUDE (loaded_at) FROM order_lines ORDER BY line_id, loaded_at), pool AS (SELECT lower(trim(vendor_name)) AS vendor_key, min(vendor_name) AS pool_name FROM vendor_pool GROUP BY 1 HAVING count(*) = 1),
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
awarded AS (SELECT a.line_id, a.vendor_id, v.vendor_name AS awarded_vendor, o.lead_time_days AS quoted_days, o.base_price_inr AS quoted_price
    FROM (SELECT DISTINCT ON (line_id) * FROM line_awards ORDER BY line_id, awarded_at DESC, award_id DESC) a
    LEFT JOIN vendor_offers o USING (offer_id) LEFT JOIN vendor_pool v ON a.vendor_id = v.vendor_id),
days AS (SELECT a.*, l.product_name, CASE WHEN regexp_full_match(trim(l.days_for_shipping_real), '[+-]?[0-9]+(\.0*)?')
         THEN CAST(regexp_extract(l.days_for_shipping_real, '[+-]?[0-9]+') AS INTEGER) END AS actual_days FROM awarded a JOIN l USING (line_id))
SELECT d.vendor_id, coalesce(r.vendor_key = lower(trim(d.awarded_vendor)), false) AS ranked_first, max(d.awarded_vendor) AS vendor_name, count(*) AS lines,
       avg(quoted_days) AS avg_quoted_days, avg(actual_days) AS avg_actual_days, avg(CAST(actual_days <= quoted_days AS INTEGER)) AS kept_share
FROM days d LEFT JOIN (SELECT * FROM ranked WHERE vendor_rank = 1) r ON d.product_name = r.product_name
WHERE quoted_days IS NOT NULL AND actual_days IS NOT NULL GROUP BY 1, 2
