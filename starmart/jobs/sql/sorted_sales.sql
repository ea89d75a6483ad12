SELECT row_number() OVER (
           ORDER BY sls_order_dt DESC NULLS LAST,
                    sls_ord_num, sls_prd_key, sls_cust_id, sls_ship_dt,
                    sls_due_dt, sls_sales, sls_quantity, sls_price) AS position,
       *
FROM crm_sales_details
