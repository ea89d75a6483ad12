SELECT (3 - grouping(category) - grouping(subcategory) - grouping(product_line))::INTEGER AS depth,
       category, subcategory, product_line, count(*) AS lines,
       count(DISTINCT order_number) AS order_count, count(DISTINCT customer_key) AS customers,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(sales_amount), 0)::DECIMAL(20, 2) AS revenue
FROM star_lines
GROUP BY ROLLUP (category, subcategory, product_line)
HAVING count(*) > 0
