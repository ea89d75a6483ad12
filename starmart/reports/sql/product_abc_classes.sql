SELECT *, row_number() OVER ranking AS position,
       (sum(revenue) OVER ranking)::DECIMAL(20, 2) AS cumulative_revenue,
       CASE WHEN lines = 0 THEN 'unsold'
            WHEN cumulative_revenue - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
            WHEN cumulative_revenue - revenue < 0.95 * sum(revenue) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT product_number, count(customer_key) AS lines,
             coalesce(sum(sales_amount), 0)::DECIMAL(20, 2) AS revenue
      FROM dim_products LEFT JOIN fact_lines_corrected USING (product_key)
      WHERE product_number IS NOT NULL GROUP BY product_number)
WINDOW ranking AS (ORDER BY revenue DESC, product_number)
