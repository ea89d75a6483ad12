SELECT CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
            THEN try_strptime(sls_order_dt::VARCHAR, '%Y%m%d')::DATE END AS order_date,
       count(*) AS lines, coalesce(sum(abs(sls_quantity::BIGINT)), 0)::BIGINT AS units,
       coalesce(sum(abs(sls_sales)), 0)::DECIMAL(20, 2) AS revenue
FROM (SELECT DISTINCT * FROM crm_sales_details)
GROUP BY ALL
