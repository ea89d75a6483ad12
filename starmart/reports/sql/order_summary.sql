SELECT order_number,
       CASE WHEN count(DISTINCT customer_key) = 1 THEN min(customer_key) END AS customer_key,
       min(order_date) AS order_date, max(shipping_date) AS last_shipping_date, count(*) AS lines,
       count(DISTINCT product_number) AS products, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(sales_amount), 0)::DECIMAL(20, 2) AS amount,
       bool_and(shipping_date IS NOT NULL) AS fully_shipped
FROM star_lines
WHERE order_number IS NOT NULL
GROUP BY order_number
