SELECT s.* REPLACE (coalesce(new_order_dt, sls_order_dt) AS sls_order_dt)
FROM crm_sales_details s
LEFT JOIN order_date_fixes USING (sls_ord_num)
