SELECT sls_ord_num, sls_ship_dt, s.sls_order_dt AS stated,
       strftime(coalesce(ordered, by_sibling), '%Y%m%d')::INTEGER AS sls_order_dt
FROM standardised_sales s
LEFT JOIN (SELECT sls_ord_num, min(ordered) AS by_sibling FROM standardised_sales GROUP BY ALL)
     USING (sls_ord_num)
