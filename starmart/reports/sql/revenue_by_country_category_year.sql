SELECT country, category, year(order_date)::INTEGER AS order_year, count(*) AS lines,
       coalesce(sum(sales_amount), 0)::DECIMAL(20, 2) AS revenue
FROM star_lines
GROUP BY ALL
