SELECT c.customer_id, count(DISTINCT order_number) AS order_count,
       coalesce(sum(sales_amount), 0)::DECIMAL(20, 2) AS revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       nullif(max(gap), 0)::INTEGER AS longest_gap_days,
       first(category ORDER BY category_revenue DESC, category) FILTER (category IS NOT NULL)
           AS top_category
FROM dim_customers_corrected c
LEFT JOIN (
    SELECT *,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap,
           coalesce(sum(sales_amount) OVER (PARTITION BY customer_id, category), 0)
               AS category_revenue
    FROM star_lines) USING (customer_id)
GROUP BY c.customer_id
