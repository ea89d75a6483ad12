SELECT country, order_year,
       row_number() OVER (PARTITION BY country, order_year
                          ORDER BY revenue DESC, product_number)::INTEGER AS position,
       product_number, revenue
FROM (SELECT country, year(order_date)::INTEGER AS order_year, product_number,
             coalesce(sum(sales_amount), 0)::DECIMAL(20, 2) AS revenue
      FROM star_lines WHERE order_date IS NOT NULL GROUP BY ALL)
QUALIFY position <= 10
