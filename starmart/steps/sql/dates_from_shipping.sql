SELECT sls_ord_num, sls_ship_dt, s.sls_order_dt AS stated,
       strftime(coalesce(ordered, by_order, shipped - 1), '%Y%m%d')::INTEGER AS sls_order_dt
FROM standardised_sales s
LEFT JOIN (SELECT sls_ord_num, coalesce(min(ordered), min(shipped) - 1) AS by_order
           FROM standardised_sales GROUP BY ALL) USING (sls_ord_num)
