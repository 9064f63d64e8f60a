WITH l AS (SELECT DISTINCT ON (line_id) * EXCLUDE (loaded_at) FROM order_lines ORDER BY line_id, loaded_at),
a AS (SELECT product_name, count(*) AS order_lines FROM l WHERE product_name IS NOT NULL GROUP BY 1),
b AS (SELECT product_name, count(*) AS offers FROM vendor_offers WHERE product_name IS NOT NULL GROUP BY 1),
n AS (SELECT coalesce(a.product_name, b.product_name) AS product_name, coalesce(order_lines, 0) AS order_lines,
             coalesce(offers, 0) AS offers FROM a FULL JOIN b ON a.product_name = b.product_name),
k AS (SELECT lower(trim(product_name)) AS match_key, * FROM n)
SELECT match_key, product_name, order_lines, offers FROM k
WHERE match_key IN (SELECT match_key FROM k GROUP BY 1 HAVING count(*) > 1)
