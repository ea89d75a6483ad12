SELECT sls_sales, sls_quantity,
       (((abs(sls_sales) * 200)::BIGINT + abs(sls_quantity::BIGINT))
        // nullif(2 * abs(sls_quantity::BIGINT), 0) * 0.01)::DECIMAL(10, 2) AS result,
       count(*) AS row_count
FROM crm_sales_details
GROUP BY sls_sales, sls_quantity
