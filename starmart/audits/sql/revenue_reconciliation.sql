SELECT stage, count(is_line) AS lines, count(is_line) - count(value) AS lines_without_amount,
       coalesce(sum(value), 0)::DECIMAL(20, 2) AS amount
FROM unnest(['raw', 'cleaned', 'no_customer', 'no_product', 'fact_corrected', 'fact_as_written'])
     stages (stage)
LEFT JOIN (
    SELECT 'raw' AS stage, true AS is_line, sls_sales AS value FROM crm_sales_details
    UNION ALL SELECT 'cleaned', true, sls_sales FROM clean_sales_corrected
    UNION ALL
    SELECT if(customer_problem IS NULL, 'no_product', 'no_customer'), true, sls_sales
    FROM unresolved_sales
    UNION ALL SELECT 'fact_corrected', true, sales_amount FROM fact_lines_corrected
    UNION ALL SELECT 'fact_as_written', true, sales_amount FROM fact_lines
) USING (stage)
GROUP BY stage
