SELECT day::DATE AS snapshot_date, count(order_date) AS open_lines,
       coalesce(sum(sls_sales), 0)::DECIMAL(20, 2) AS open_amount,
       count(*) FILTER (due_date < day) AS overdue_lines
FROM generate_series(DATE '2021-01-01', DATE '2024-12-31', INTERVAL 1 DAY) days (day)
LEFT JOIN dated_sales ON order_date <= day AND coalesce(shipping_date, DATE '9999-12-31') > day
GROUP BY ALL
