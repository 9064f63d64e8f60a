WITH l AS (SELECT DISTINCT ON (line_id) * EXCLUDE (loaded_at) FROM order_lines ORDER BY line_id, loaded_at),
checks AS (
    SELECT line_id, 'no_product' AS rule, product_name AS raw_value FROM l WHERE product_name IS NULL OR trim(product_name) = ''
    UNION ALL SELECT line_id, 'bad_status', order_status FROM l WHERE upper(trim(order_status)) IS NULL OR upper(trim(order_status)) NOT IN ('COMPLETE', 'CLOSED', 'PENDING', 'PROCESSING', 'PENDING_PAYMENT', 'CANCELED', 'SUSPECTED_FRAUD')
    UNION ALL SELECT line_id, 'bad_date', order_date FROM l WHERE coalesce(try_strptime(trim(order_date), '%m/%d/%Y %H:%M'), try_strptime(trim(order_date), '%m/%d/%Y')) IS NULL
    UNION ALL SELECT line_id, 'bad_real_days', days_for_shipping_real FROM l
              WHERE days_for_shipping_real IS NOT NULL AND (CASE WHEN regexp_full_match(trim(days_for_shipping_real), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(days_for_shipping_real), '^[+-]?[0-9]+') AS INTEGER) END) IS NULL
    UNION ALL SELECT line_id, 'bad_sales', CASE WHEN CAST(sales AS VARCHAR) IN ('nan', '-nan') THEN 'NaN' ELSE CAST(sales AS VARCHAR) END FROM l
              WHERE sales IS NULL OR CAST(sales AS VARCHAR) IN ('nan', '-nan'))
SELECT line_id, rule, raw_value FROM checks
