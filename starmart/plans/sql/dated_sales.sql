-- The sales lines as cleaned by the corrected rules, with their three date codes as days.
SELECT *,
       CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
            THEN try_strptime(sls_order_dt::VARCHAR, '%Y%m%d')::DATE END AS order_date,
       CASE WHEN sls_ship_dt BETWEEN 10000000 AND 99999999
            THEN try_strptime(sls_ship_dt::VARCHAR, '%Y%m%d')::DATE END AS shipping_date,
       CASE WHEN sls_due_dt BETWEEN 10000000 AND 99999999
            THEN try_strptime(sls_due_dt::VARCHAR, '%Y%m%d')::DATE END AS due_date
FROM clean_sales_corrected
