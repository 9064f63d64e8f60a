WITH l AS (SELECT DISTINCT ON (line_id) * EXCLUDE (loaded_at) FROM order_lines ORDER BY line_id, loaded_at),
a AS (SELECT category_name, coalesce(CAST(trunc((epoch_us((SELECT max(coalesce(try_strptime(trim(order_date), '%m/%d/%Y %H:%M'), try_strptime(trim(order_date), '%m/%d/%Y'))) FROM order_lines)) - epoch_us(coalesce(try_strptime(trim(order_date), '%m/%d/%Y %H:%M'), try_strptime(trim(order_date), '%m/%d/%Y')))) / 86400000000) AS BIGINT), 0) AS age, (CASE WHEN CAST(sales AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE sales END) AS sales
      FROM l WHERE upper(trim(order_status)) IN ('PENDING', 'PROCESSING', 'PENDING_PAYMENT'))
SELECT category_name, CASE WHEN age BETWEEN 0 AND 30 THEN '0-30' WHEN age BETWEEN 31 AND 90 THEN '31-90'
            WHEN age BETWEEN 91 AND 180 THEN '91-180' WHEN age BETWEEN 181 AND 365 THEN '181-365'
            WHEN age >= 366 THEN '366+' END AS age_band, count(*) AS lines, sum(sales) AS order_value FROM a GROUP BY 1, 2
