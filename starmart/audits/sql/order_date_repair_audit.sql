SELECT sls_ord_num AS order_number, count(*) AS lines, count(*) - count(ordered) AS invalid_lines,
       CASE WHEN count(ordered) > 0 THEN 'sibling' WHEN count(shipped) > 0 THEN 'shipping'
            ELSE 'none' END AS rule,
       coalesce(min(ordered), min(shipped) - 1) AS rule_date,
       CASE WHEN new_order_dt BETWEEN 10000000 AND 99999999
            THEN try_strptime(new_order_dt::VARCHAR, '%Y%m%d')::DATE END AS listed_date,
       rule_date = listed_date AS agrees
FROM standardised_sales
LEFT JOIN order_date_fixes USING (sls_ord_num)
WHERE sls_ord_num IS NOT NULL
GROUP BY sls_ord_num, new_order_dt
HAVING invalid_lines > 0 OR new_order_dt IS NOT NULL
