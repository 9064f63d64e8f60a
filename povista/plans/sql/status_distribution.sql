WITH l AS (SELECT DISTINCT ON (line_id) * EXCLUDE (loaded_at) FROM order_lines ORDER BY line_id, loaded_at),
c AS (SELECT upper(trim(order_status)) AS status, count(*) AS lines FROM l WHERE upper(trim(order_status)) IS NOT NULL GROUP BY 1)
SELECT status, lines, lines / sum(lines) OVER () AS share FROM c
