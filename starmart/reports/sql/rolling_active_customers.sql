SELECT day::DATE AS report_date,
       count(DISTINCT customer_id) FILTER (order_date = day) AS customers_1d,
       count(DISTINCT customer_id) FILTER (order_date > day::DATE - 30) AS customers_30d,
       count(DISTINCT customer_id) AS customers_365d
FROM generate_series(DATE '2021-01-01', DATE '2024-12-31', INTERVAL 1 DAY) days (day)
LEFT JOIN (SELECT DISTINCT customer_id, order_date FROM purchases)
  ON order_date <= day::DATE AND order_date > day::DATE - 365
GROUP BY day
