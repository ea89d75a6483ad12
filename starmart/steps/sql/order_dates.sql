SELECT sls_order_dt,
       CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
            THEN try_strptime(sls_order_dt::VARCHAR, '%Y%m%d')::DATE END AS result,
       count(*) AS row_count
FROM crm_sales_details
GROUP BY sls_order_dt
