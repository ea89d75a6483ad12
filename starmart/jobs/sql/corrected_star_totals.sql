SELECT table_name, row_count, row_count AS max_key, business_keys, linked_rows,
       coalesce(amount, 0)::DECIMAL(20, 2) AS amount,
       coalesce(null_cells, 0)::BIGINT AS null_cells, coalesce(text_chars, 0)::BIGINT AS text_chars
FROM (SELECT 'dim_customers' AS table_name, count(*) AS row_count,
             count(DISTINCT customer_id) AS business_keys,
             count(*) FILTER (customer_key IN (SELECT customer_key FROM fact_lines_corrected))
                 AS linked_rows,
             0 AS amount,
             sum($null_cells) AS null_cells,
             sum(length(concat(customer_number, first_name, last_name, country, marital_status,
                               gender))) AS text_chars
      FROM dim_customers_corrected
      UNION ALL
      SELECT 'dim_products', count(*), count(DISTINCT product_number),
             count(*) FILTER (product_key IN (SELECT product_key FROM fact_lines_corrected)),
             sum(cost),
             sum($null_cells),
             sum(length(concat(product_number, product_name, category_id, category, subcategory,
                               maintenance, product_line)))
      FROM dim_products
      UNION ALL
      SELECT 'fact_sales', count(*), count(DISTINCT order_number), count(*), sum(sales_amount),
             sum($null_cells),
             sum(length(order_number))
      FROM fact_lines_corrected)
