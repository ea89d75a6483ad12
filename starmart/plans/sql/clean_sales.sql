SELECT s.* EXCLUDE (raw_number, ordered, shipped)
           REPLACE (coalesce(f.new_order_dt, s.sls_order_dt) AS sls_order_dt)
FROM standardised_sales s
LEFT JOIN order_date_fixes f ON f.sls_ord_num = s.raw_number
