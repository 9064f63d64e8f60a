WITH l AS (SELECT DISTINCT ON (line_id) * EXCLUDE (loaded_at) FROM order_lines ORDER BY line_id, loaded_at),
c AS (SELECT product_name, count(*) AS approx_lines FROM l WHERE product_name IS NOT NULL GROUP BY 1)
SELECT product_name, approx_lines, approx_lines / (SELECT count(*) FROM l) AS approx_share FROM c
WHERE approx_lines >= 1e-2 * (SELECT count(*) FROM l)
