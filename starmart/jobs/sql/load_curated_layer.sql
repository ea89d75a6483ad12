SELECT 'dim_customers' AS table_name, count(*) AS row_count, count(*) AS max_key,
       count(DISTINCT customer_id) AS business_keys,
       count(*) FILTER (customer_key IN (SELECT customer_key FROM fact_lines)) AS linked_rows,
       0::DECIMAL(20, 2) AS amount
FROM dim_customers
UNION ALL
SELECT 'dim_products', count(*), count(*), count(DISTINCT product_number),
       count(*) FILTER (product_key IN (SELECT product_key FROM fact_lines)),
       coalesce(sum(cost), 0)::DECIMAL(20, 2)
FROM dim_products
UNION ALL
SELECT 'fact_sales', count(*), count(*), count(DISTINCT order_number), count(*),
       coalesce(sum(sales_amount), 0)::DECIMAL(20, 2)
FROM fact_lines
