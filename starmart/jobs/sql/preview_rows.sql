SELECT row_number() OVER (
           ORDER BY sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
                    sls_sales, sls_quantity, sls_price)::INTEGER AS position,
       *
FROM clean_sales
QUALIFY position <= 5
