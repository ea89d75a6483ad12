SELECT *
FROM fact_lines_corrected
JOIN dim_customers_corrected USING (customer_key)
JOIN dim_products USING (product_key)
