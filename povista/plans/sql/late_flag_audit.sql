WITH l AS (SELECT DISTINCT ON (line_id) * EXCLUDE (loaded_at) FROM order_lines ORDER BY line_id, loaded_at),
k AS (SELECT line_id, late_delivery_risk AS stated, (CASE WHEN regexp_full_match(trim(days_for_shipping_real), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(days_for_shipping_real), '^[+-]?[0-9]+') AS INTEGER) END) AS real_days,
             days_for_shipment_scheduled AS scheduled_days FROM l),
e AS (SELECT *, CAST(greatest(real_days, 1) > scheduled_days AS INTEGER) AS expected FROM k
      WHERE real_days IS NOT NULL AND scheduled_days IS NOT NULL)
SELECT line_id, stated, expected, real_days, scheduled_days FROM e WHERE stated IS NULL OR stated <> expected
