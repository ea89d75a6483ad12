-- Sales lines with trimmed keys and mended measures, their raw order number, and their date codes
-- as days. The price is worked out in whole cents, so that no tie is lost to floating point.
SELECT nullif(trim(r.sls_ord_num, $whitespace), '') AS sls_ord_num,
       nullif(trim(r.sls_prd_key, $whitespace), '') AS sls_prd_key,
       sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
       abs(r.sls_sales) AS sls_sales,
       abs(r.sls_quantity) AS sls_quantity,
       CAST((CAST(abs(r.sls_sales) * 200 AS BIGINT) + abs(r.sls_quantity))
            // nullif(2 * abs(CAST(r.sls_quantity AS BIGINT)), 0) * 0.01
            AS DECIMAL(10, 2)) AS sls_price,
       r.sls_ord_num AS raw_number,
       CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
            THEN try_strptime(sls_order_dt::VARCHAR, '%Y%m%d')::DATE END AS ordered,
       CASE WHEN sls_ship_dt BETWEEN 10000000 AND 99999999
            THEN try_strptime(sls_ship_dt::VARCHAR, '%Y%m%d')::DATE END AS shipped
FROM crm_sales_details r
