WITH l AS (SELECT DISTINCT ON (line_id) * EXCLUDE (loaded_at) FROM order_lines ORDER BY line_id, loaded_at),
v AS (SELECT category_name, (CASE WHEN CAST(sales AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE sales END) AS v FROM l WHERE (CASE WHEN CAST(sales AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE sales END) IS NOT NULL),
r AS (SELECT category_name, v, row_number() OVER (PARTITION BY category_name ORDER BY v) AS rk,
             count(*) OVER (PARTITION BY category_name) AS n FROM v)
SELECT category_name, max(n) AS lines,
       max(v) FILTER (WHERE rk = greatest(1, ceil(5e-1 * n))) AS p50,
       max(v) FILTER (WHERE rk = greatest(1, ceil(9e-1 * n))) AS p90,
       max(v) FILTER (WHERE rk = greatest(1, ceil(99e-2 * n))) AS p99
FROM r GROUP BY category_name
