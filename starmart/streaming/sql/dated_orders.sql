SELECT sls_ord_num AS order_number, coalesce(min(ordered), min(shipped) - 1) AS order_date,
       CASE WHEN count(ordered) > 0 THEN 'order' WHEN count(shipped) > 0 THEN 'shipping'
            ELSE 'none' END AS date_source,
       count(*) AS lines, count(*) - count(ordered) AS undated_lines,
       coalesce(sum(sls_sales), 0)::DECIMAL(20, 2) AS amount
FROM standardised_sales
WHERE sls_ord_num IS NOT NULL
GROUP BY sls_ord_num
