SELECT * EXCLUDE (raw_number, ordered, shipped) REPLACE (
    strftime(
        CASE WHEN sls_ord_num IS NULL THEN coalesce(ordered, shipped - 1)
             ELSE coalesce(ordered, min(ordered) OVER same_order, min(shipped) OVER same_order - 1)
        END, '%Y%m%d')::INTEGER AS sls_order_dt)
FROM standardised_sales
WINDOW same_order AS (PARTITION BY sls_ord_num)
