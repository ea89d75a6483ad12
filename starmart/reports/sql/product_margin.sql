SELECT product_number, year(order_date)::INTEGER AS order_year, sum(quantity)::BIGINT AS units,
       sum(sales_amount)::DECIMAL(20, 2) AS revenue,
       sum(quantity::BIGINT * cost)::DECIMAL(30, 2) AS total_cost,
       (revenue - total_cost)::DECIMAL(30, 2) AS margin,
       margin::DOUBLE / nullif(revenue, 0)::DOUBLE AS margin_rate,
       count(*) FILTER (cost = 0) AS uncosted_lines
FROM star_lines
WHERE sales_amount IS NOT NULL AND quantity IS NOT NULL
GROUP BY product_number, order_year
